"""Incrementally written Parquet tables. Each increment is a version of an :class:`Output`.

Increments are committed atomically, so an interrupted job leaves the table unchanged.
"""

from collections.abc import Mapping, Sequence
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from holdfast.operators.ordering import get_latest_records
from holdfast.sources.csv_files import to_file_name
from holdfast.sources.outputs import Output
from holdfast.sources.storage import Folder

# Pending deltas are compacted once they reach this fraction of the snapshot's size, or this count.
_COMPACTION_RATIO_THRESHOLD = 0.5
_COMPACTION_COUNT_THRESHOLD = 256


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._schema = spark, schema
        self._output = Output(spark, path)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append ``df``. An increment with the same metadata as the previous one is treated as a retry and skipped."""
        if metadata and self._output.finished(**metadata):
            return
        with self._output.publish(**metadata) as version_path:
            df.select(
                [f"`{name}`" for name in StructType.fromDDL(self._schema).names]
            ).write.parquet(version_path)

    def read(self) -> DataFrame:
        paths = self._output.complete_paths()
        df = self._spark.read.schema(self._schema).parquet(*paths)
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins against it.
        return df if paths else df.limit(0)


class RunTable:
    """A table versioned separately for each ``run``, so that runs can be overwritten independently."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark, self._schema = spark, schema
        self._folder = Folder(spark, path)

    def replace(self, df: DataFrame, runs: Mapping[str, Mapping[str, Any]]) -> None:
        """Overwrite ``runs`` with ``df`` in one job, publishing each with its metadata. Other runs are unchanged."""
        with self._folder.temporary_child("_staging") as staging:
            df.selectExpr("*", "run AS of_run").write.partitionBy("of_run").parquet(
                (staging / "runs").path
            )
            partitions_by_run = {
                run: partition
                for (run,), partition in (staging / "runs").partitions(["of_run"])
            }
            for run, metadata in runs.items():
                with Output(
                    self._spark, (self._folder / to_file_name(run)).path
                ).publish(**metadata) as version_path:
                    if run in partitions_by_run:
                        partitions_by_run[run].move_to(
                            Folder(self._spark, version_path)
                        )

    def read(self) -> DataFrame:
        outputs = [
            Output(self._spark, (self._folder / name).path)
            for name in self._folder.names()
        ]
        paths = [path for output in outputs for path, _ in islice(output.versions(), 1)]
        return self._spark.read.schema(self._schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each key.

    This makes merges idempotent and independent of their order. It also lets a small merge write
    only a delta, which is deduplicated on read, instead of rewriting a large table. Deltas are
    compacted into a full snapshot once enough of them are pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_cols: Sequence[str],
        version: str,
    ):
        self._spark = spark
        self._schema = schema
        self._keys = key_cols
        self._version = version
        self._output = Output(spark, path)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``: insert new keys and replace existing rows that have an older version."""
        active_paths = self._live()
        updates_df = updates_df.select(StructType.fromDDL(self._schema).names)
        *delta_sizes, snapshot_size = [
            Folder(self._spark, path).size() for path in active_paths
        ] or [0]
        if (
            sum(delta_sizes) >= _COMPACTION_RATIO_THRESHOLD * snapshot_size
            or len(delta_sizes) >= _COMPACTION_COUNT_THRESHOLD
        ):
            self._publish(
                (
                    updates_df.union(self._scan(active_paths))
                    if active_paths
                    else updates_df
                ),
                whole=True,
            )
        else:
            self._publish(updates_df, whole=False)

    def compact(self) -> None:
        """Compact pending deltas into a new snapshot, so that reads need no deduplication."""
        if len(active_paths := self._live()) > 1:
            self._publish(self._scan(active_paths), whole=True)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined to ``only``, whose columns must be a prefix of the key columns.

        Files are sorted by key, so the scan skips data below the smallest requested key.
        """
        active_paths = self._live()
        df = self._scan(active_paths)
        if only is not None:
            df = df.where(col(self._keys[0]) >= only.agg(F.min(self._keys[0])).scalar())
            df = df.join(only, only.columns, "left_semi").select(df.columns)
        return self._resolve(df) if len(active_paths) > 1 else df

    def since(self, min_version: int) -> DataFrame:
        """Return rows with a version of at least ``min_version``. Older files are skipped using their statistics."""
        return self._resolve(
            self._scan(self._live()).where(f"{self._version} >= {min_version}")
        )

    def superseded(self) -> list[str]:
        """Return the version folders that new readers no longer need, so the table's owner can expire them."""
        return [path for path, _ in self._output.versions()][len(self._live()) :]

    def _live(self) -> list[str]:
        """Return the paths of the pending deltas, newest first, followed by the latest full snapshot."""
        paths = []
        for path, metadata in self._output.versions():
            paths.append(path)
            if metadata["whole"]:
                break
        return paths

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self._keys, self._version)

    def _publish(self, df: DataFrame, whole: bool) -> None:
        with self._output.publish(whole=whole) as version_path:
            self._resolve(df).write.parquet(version_path)
