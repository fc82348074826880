"""Process each row with the checkpoint for its ``run``, loaded once and cached per Python worker."""

from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from holdfast.models.versions import row_hash, version_from_hash_sum
from holdfast.session import parallelism
from holdfast.sources.filesystem import resolve_filesystem, tasks_can_open
from holdfast.sources.storage import Folder, scratch_path

MAX_BROADCAST_BYTES = 64 << 20


class WorkerCache:
    """Caches up to ``size`` loaded models per Python worker across tasks.

    Entries are stored in the worker's copy of an empty broadcast variable, which is released when it runs other work.
    """

    def __init__(self, spark: SparkSession, size: int):
        self._held = spark.sparkContext.broadcast({})
        self._size = size

    def get(self, key: Hashable, loader: Callable[[], Any]) -> Any:
        entries = self._held.value
        if key not in entries:
            if len(entries) >= self._size:
                del entries[next(iter(entries))]
            entries[key] = loader()
        return entries[key]


class CheckpointTable:
    """Checkpoints stored as rows of any schema with a ``run`` column; ``loader`` builds a model from a run's rows.

    Checkpoints within the broadcast size limit are broadcast, which avoids a shuffle. Larger ones are written to
    scratch storage, partitioned by run, for the workers to read. Only the input rows are then shuffled, once, so
    each task handles a single run and each worker holds one checkpoint at a time.
    """

    def __init__(
        self,
        parts: DataFrame,
        loader: Callable[[pa.Table], Any],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        spark = parts.sparkSession
        size = octet_length(to_json(struct("*")))
        run_stats = sorted(
            parts.groupBy("run").agg(F.sum(size), F.sum(row_hash())).collect()
        )
        self.versions = {
            run: version_from_hash_sum(hash_sum) for run, _, hash_sum in run_stats
        }
        self.runs = list(self.versions)
        self._load = loader
        self._small = sum(n_bytes for _, n_bytes, _ in run_stats) <= max_broadcast_bytes
        self._cache = WorkerCache(spark, len(self.runs) if self._small else 1)
        if self._small:
            self._fetch = partial(
                _read_from_broadcast, spark.sparkContext.broadcast(parts.toArrow())
            )
        elif tasks_can_open(
            uri := Folder(spark, scratch_path(spark, "checkpoints")).uri()
        ):
            parts.withColumn("run_no", self._run_no("run")).write.partitionBy(
                "run_no"
            ).parquet(uri)
            self._fetch = partial(_read_from_storage, uri, self.runs)
        else:
            raise RuntimeError(
                f"these checkpoints are too large to broadcast, and PyArrow cannot open {uri}"
            )

    def apply(
        self,
        df: DataFrame,
        run: str,
        func: Callable[..., pa.Array],
        input_cols: Sequence[Column | str],
        return_type: str,
    ) -> DataFrame:
        """Add ``func(model, *input_cols)`` as a ``_result`` column of ``return_type``, using the model named in column ``run``."""
        cache = self._cache
        fetch = self._fetch
        loader = self._load

        def get_model(run_name: str) -> Any:
            return cache.get(run_name, lambda: loader(fetch(run_name)))

        @arrow_udf(return_type)
        def apply_checkpoints(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            for runs, *columns in batches:
                indices_by_run = {
                    run_name: pc.indices_nonzero(pc.equal(runs, run_name))
                    for run_name in runs.unique().to_pylist()
                }
                results = [
                    func(
                        get_model(run_name),
                        *[column.take(indices) for column in columns],
                    )
                    for run_name, indices in indices_by_run.items()
                ]
                yield pa.concat_arrays(results).take(
                    np.argsort(np.concatenate(list(indices_by_run.values())))
                )

        if not self._small:
            partitions_per_run = parallelism(df.sparkSession)
            partition_id = (
                self._run_no(run) * partitions_per_run
                + pmod(xxhash64("*"), lit(partitions_per_run))
            ).cast("int")
            df = (
                df.withColumn("_task", partition_id)
                .repartitionById(len(self.runs) * partitions_per_run, "_task")
                .drop("_task")
            )
        return df.withColumn("_result", apply_checkpoints(run, *input_cols))

    def _run_no(self, run: str) -> Column:
        return array_position(lit(self.runs), col(run)) - 1


def _read_from_broadcast(parts: Broadcast, run: str) -> pa.Table:
    return parts.value.filter(pc.field("run") == run)


def _read_from_storage(uri: str, runs: list[str], run: str) -> pa.Table:
    filesystem, path = resolve_filesystem(f"{uri}/run_no={runs.index(run)}")
    return pq.read_table(path, filesystem=filesystem, partitioning=None)
