"""Utilities for reading file streams and managing the lifecycle of streaming queries."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from holdfast.session import parallelism
from holdfast.sources.incremental import KeyedTable
from holdfast.sources.storage import Folder

Trigger = Mapping[str, Any]
"""Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``."""

AVAILABLE_NOW: Trigger = {"availableNow": True}
_BYTES_PER_TASK = 128 << 20

# These streams never drop late rows, so state is never evicted. Use RocksDB to keep it on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet as a stream from ``path``, which may be a folder or a single file.

    A backlog is processed in micro-batches capped at ``files_per_batch`` files if given, else at 128 MB per task.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", _BYTES_PER_TASK * parallelism(spark)
        )
    if Folder(spark, path).is_file():
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


class StreamJob:
    """A streaming job that stores its tables and checkpoints in one folder and resumes from them on restart."""

    def __init__(
        self, spark: SparkSession, path: str, trigger: Trigger = AVAILABLE_NOW
    ):
        self._spark = spark
        self._path = path
        self._trigger = trigger

    def _start(self, writer: DataStreamWriter, name: str = "main") -> StreamingQuery:
        conf = self._spark.conf
        defaults = {
            key: value
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
            if conf.get(key, None) is None
        }
        for key, value in defaults.items():
            conf.set(key, value)
        try:
            return writer.trigger(**self._trigger).start(
                checkpointLocation=f"{self._path}/progress/{name}"
            )
        finally:
            for key in defaults:
                conf.unset(key)

    def _keyed_table(
        self, name: str, schema: str, key_columns: Sequence[str], version_column: str
    ) -> KeyedTable:
        return KeyedTable(
            self._spark, f"{self._path}/{name}", schema, key_columns, version_column
        )

    def _mirror(self, name: str, schema: str, key_columns: Sequence[str]) -> "Mirror":
        return Mirror(
            self._keyed_table(
                name, f"{schema}, batch_id bigint", key_columns, "batch_id"
            )
        )


class Mirror:
    """A materialized streaming aggregate. Each micro-batch upserts only the rows it changed."""

    def __init__(self, table: KeyedTable):
        self._table = table

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table.merge(updates_df.selectExpr("*", f"{batch_id}L AS batch_id"))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current aggregate; see :meth:`holdfast.sources.incremental.KeyedTable.read`."""
        return self._table.read(only).drop("batch_id")

    def changed_since(self, batch_id: int) -> DataFrame:
        return self._table.since(batch_id).drop("batch_id")


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
