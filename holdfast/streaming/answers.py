"""Streaming jobs that generate and extract answers as their inputs arrive."""

from dataclasses import asdict
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.generation import (
    GREEDY,
    CheckpointSet,
    GenerationSettings,
    require_checkpoints,
    with_prompt,
)
from holdfast.operators.scoring import extract_predictions, held_out
from holdfast.session import run_concurrently
from holdfast.sources.generations import GenerationStore
from holdfast.sources.incremental import KeyedTable
from holdfast.sources.outputs import Output, version_number
from holdfast.sources.tables import SCHEMAS
from holdfast.streaming.runtime import StreamJob
from holdfast.tasks import QA, Task

_RESULT_SCHEMA = (
    "example_id bigint, run string, prediction string, raw_generation string"
)
_ANSWER_SCHEMA = "run string, example_id bigint, generation_id bigint, generated_at timestamp, prediction string, normalized string"


class PredictionStreamJob(StreamJob):
    """Runs inference on incoming test examples with one model checkpoint and appends the answers to :attr:`results`.

    Stored results are not regenerated after a restart. An example whose model call fails stays in
    ``results.failed()`` and is retried on each start.

    Results from different model weights are never mixed. Starting with a different run, checkpoint version, task
    or settings creates a new results version and reprocesses all examples received so far; older versions stay on
    disk. A checkpoint without a version is assumed to be unchanged.
    """

    @property
    def results(self) -> GenerationStore:
        """The latest version of the results."""
        return GenerationStore(
            self._spark, f"{self._editions.current()}/results", _RESULT_SCHEMA
        )

    @property
    def _editions(self) -> Output:
        return Output(self._spark, f"{self._path}/editions")

    def follow(
        self,
        examples_df: DataFrame,
        checkpoints: CheckpointSet,
        run: str,
        settings: GenerationSettings = GREEDY,
        task: Task = QA,
    ) -> list[StreamingQuery]:
        require_checkpoints(checkpoints, [run])
        config = {
            "run": run,
            "checkpoint": checkpoints.versions.get(run),
            "task": asdict(task),
            **asdict(settings),
        }
        version = self._edition_of(config)
        results = self.results
        batches_since_start = count()
        failed_df = results.failed().selectExpr("example_id", "failed_prompt AS prompt")
        results.complete(failed_df, checkpoints, [run], settings, task)

        def generate_answers(prompts_df: DataFrame, _: int) -> None:
            # Only the first micro-batch after a start can be a replay, so later ones skip the check for stored results.
            generate = results.answer if next(batches_since_start) else results.complete
            generate(
                prompts_df.withColumn("runs", lit([run])),
                checkpoints,
                [run],
                settings,
                task,
            )

        test_df = with_prompt(held_out(examples_df), task).select(
            "example_id", "prompt"
        )
        return [
            self._start(
                test_df.writeStream.foreachBatch(generate_answers), f"edition-{version}"
            )
        ]

    def _edition_of(self, config: dict) -> int:
        """Return the latest version number, first publishing a new version unless the latest matches ``config``."""
        if path := self._editions.finished(**config):
            return version_number(path)
        with self._editions.publish(**config) as path:
            return version_number(path)


class AnswerStreamJob(StreamJob):
    """Upserts the latest answer per run and example into :attr:`answers`.

    Rows without an ``example_id`` go to :attr:`quarantine`. The upsert keeps the highest ``generation_id`` even
    with late or duplicate rows, so the stream itself is stateless.
    """

    @property
    def answers(self) -> KeyedTable:
        return self._keyed_table(
            "answers", _ANSWER_SCHEMA, ["run", "example_id"], "generation_id"
        )

    @property
    def quarantine(self) -> KeyedTable:
        return self._keyed_table(
            "quarantine", SCHEMAS["generations"], ["generation_id"], "generation_id"
        )

    def follow(
        self, generations_df: DataFrame, task: Task = QA
    ) -> list[StreamingQuery]:
        def upsert(batch_df: DataFrame, _: int) -> None:
            answers_df = extract_predictions(
                batch_df.where("example_id IS NOT NULL"), task
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.answers.merge(
                    answers_df.withColumn("normalized", task.normalize("prediction"))
                ),
                lambda: self.quarantine.merge(batch_df.where("example_id IS NULL")),
            )

        return [self._start(generations_df.writeStream.foreachBatch(upsert))]
