"""Build a training corpus incrementally from a stream of mixed examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators import routing
from holdfast.operators.routing import FOLDER_SPLIT_KEYS
from holdfast.sources.storage import read_partitioned
from holdfast.sources.tables import SCHEMAS
from holdfast.streaming.runtime import StreamJob
from holdfast.tasks import TASKS, Task


class CorpusStreamJob(StreamJob):
    """Appends the rendered text of rows in the trainer splits to the corpus, quarantining those with an unknown task.

    Both outputs are file sinks, whose commit logs guarantee exactly-once output across restarts.
    """

    def follow(
        self, mixed_df: DataFrame, tasks: Sequence[Task] = TASKS
    ) -> list[StreamingQuery]:
        df = routing.with_task(routing.select_trainer_splits(mixed_df))
        is_registered = routing.is_registered(tasks)
        texts_df = routing.render_mixed(
            df.where(is_registered), tasks, ["row_id", *FOLDER_SPLIT_KEYS, "task"]
        )
        writers = {
            "corpus": texts_df.writeStream.partitionBy(*FOLDER_SPLIT_KEYS),
            "quarantine": df.where(~is_registered).writeStream,
        }
        return [
            self._start(
                writer.format("parquet").option("path", f"{self._path}/{name}"), name
            )
            for name, writer in writers.items()
        ]

    def corpus(self) -> DataFrame:
        schema = "row_id bigint, folder string, split string, task string, text string"
        corpus_df = self._spark.read.schema(schema).parquet(f"{self._path}/corpus")
        return read_partitioned(
            corpus_df,
            ["row_id", *FOLDER_SPLIT_KEYS, "task", "text"],
            *FOLDER_SPLIT_KEYS,
        )

    def quarantine(self, schema: str = SCHEMAS["mixed_examples"]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._path}/quarantine")
