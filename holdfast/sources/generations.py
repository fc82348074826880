"""Store for model generations, committed in batches so interrupted jobs lose little work and failures can be retried."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, size, when, xxhash64
from pyspark.sql.types import StructType

from holdfast.operators import generation
from holdfast.operators.generation import CheckpointSet, GenerationSettings
from holdfast.sources.incremental import AppendTable
from holdfast.sources.storage import scratch_path, scratch_scope, write_table
from holdfast.tasks import Task

_GENERATION_KEY = ["run", "example_id"]


class GenerationStore:
    """Stores the result of every model call with the columns in ``schema``. Failed calls also record their prompt.

    If ``versions`` is given, each result is tagged with its run's version, and reads ignore all other versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        versions: Mapping[str, str] | None = None,
    ):
        self._columns = [f"`{name}`" for name in StructType.fromDDL(schema).names]
        self._tries = AppendTable(
            spark, path, f"{schema}, failed_prompt string, _checkpoint string"
        )
        self._version = generation.version_of_run(versions or {})

    def read(self) -> DataFrame:
        """Return the successful generations, one per run and example."""
        return (
            self._own_tries().where("raw_generation IS NOT NULL").select(self._columns)
        )

    def failed(self) -> DataFrame:
        """Return the (run, example) pairs for which every attempt has failed, with their ``failed_prompt``."""
        failures_df = self._own_tries().where("failed_prompt IS NOT NULL")
        return (
            failures_df.limit(0)
            if failures_df.isEmpty()
            else failures_df.distinct().join(self.read(), _GENERATION_KEY, "left_anti")
        )

    def add(self, results_df: DataFrame) -> None:
        prompt = col("prompt") if "prompt" in results_df.columns else lit("")
        metadata_cols = {
            "failed_prompt": when(isnull("raw_generation"), prompt),
            "_checkpoint": self._version,
        }
        self._tries.append(results_df.withColumns(metadata_cols))

    def answer(
        self,
        requests_df: DataFrame,
        models: CheckpointSet,
        runs: Sequence[str],
        settings: GenerationSettings,
        task: Task,
    ) -> None:
        """Run inference on ``requests_df`` and store the results."""
        generate_in_chunks(requests_df, models, runs, settings, task, self.add)

    def complete(
        self,
        prompts_df: DataFrame,
        models: CheckpointSet,
        runs: Sequence[str],
        settings: GenerationSettings,
        task: Task,
    ) -> None:
        """For each of ``runs``, run inference on the prompts that have no successful generation yet."""
        for run_group in generation.group_runs_into_passes(models, runs):
            requests_df = prompts_df.withColumn("runs", lit(list(run_group)))
            self.answer(
                generation.drop_completed_requests(requests_df, self.read(), run_group),
                models,
                run_group,
                settings,
                task,
            )

    def _own_tries(self) -> DataFrame:
        return (
            self._tries.read()
            .where(self._version.eqNullSafe(col("_checkpoint")))
            .drop("_checkpoint")
        )


def generate_in_chunks(
    requests_df: DataFrame,
    models: CheckpointSet,
    runs: Sequence[str],
    settings: GenerationSettings,
    task: Task,
    commit: Callable[[DataFrame], None],
) -> None:
    """Run inference on ``requests_df``, calling ``commit`` with about ``models.calls_per_commit`` results at a time."""
    spark = requests_df.sparkSession
    n_calls = requests_df.agg(F.sum(size("runs"))).first()[0] or 0
    n_chunks = ceil(n_calls / models.calls_per_commit)
    with scratch_scope(spark):
        chunk_dfs = [requests_df] * n_chunks
        if n_chunks > 1:
            bucketed_df = requests_df.withColumn(
                "_chunk", pmod(xxhash64("example_id"), lit(n_chunks)).cast("string")
            )
            staged_df = write_table(
                bucketed_df, scratch_path(spark, "requests"), "_chunk"
            )
            chunk_dfs = (
                staged_df.where(col("_chunk") == str(chunk_id)).drop("_chunk")
                for chunk_id in range(n_chunks)
            )
        for chunk_df in chunk_dfs:
            commit(generation.run_inference(chunk_df, models, runs, settings, task))
