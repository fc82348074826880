"""Read manifest files by byte range, so that text can be parsed without being shuffled.

In CSV and JSON, the meaning of a byte depends on the preceding bytes, but only through a few parser states, such as
being inside quotes. :func:`propagate_chunk_states` splits files into chunks, summarizes each chunk for every possible
start state, and scans the summaries in order (one small row per chunk) to resolve the actual states. Readers use
these to find record start offsets, and :func:`read_ranges` fetches the bytes between any two offsets.

Files are read more than once and must not change while their rows are in use.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from holdfast.sources.filesystem import resolve_filesystem
from holdfast.sources.manifest import Manifest, resolve_readable_path
from holdfast.sources.storage import escape_glob

CHUNK_BYTES = 2 << 20
# Unsplittable ranges larger than this are reported as errors, so that a task does not run out of memory.
MAX_RANGE_BYTES = 256 << 20

_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_TASK = 64 << 20
_FILES_PER_TASK = 2000


def read_ranges(
    manifest: Manifest,
    ranges: DataFrame,
    name: str,
    kind: str,
    digest: Callable[..., Any],
    *inputs: str,
) -> DataFrame:
    """Read ``ranges`` in parallel and add column ``name`` of DDL type ``kind``.

    The column is the result of calling ``digest`` with each range's bytes and ``inputs`` columns. A range covers
    bytes ``[start, end)`` of ``file_path``. Filters on other columns are applied before the read.
    """
    result_type = to_arrow_type(DataType.fromDDL(kind))
    decompressed_dir = manifest.unpacked_in
    n_cores = ranges.sparkSession.sparkContext.defaultParallelism
    min_tasks = ceil(
        manifest.n_bytes / _BYTES_PER_TASK + manifest.n_files / _FILES_PER_TASK
    )
    n_tasks = max(
        1, min_tasks, min(n_cores, manifest.n_files + manifest.n_bytes // CHUNK_BYTES)
    )

    @arrow_udf(kind)
    def read_and_process(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            values, n_bytes = [], 0
            for uri, start, end, data, *extra_args in zip(
                *(column.to_pylist() for column in columns)
            ):
                if n_bytes > _BYTES_PER_BATCH:
                    yield pa.array(values, result_type)
                    values, n_bytes = [], 0
                if data is None:
                    data = _read(
                        resolve_readable_path(uri, decompressed_dir), start, end
                    )
                values.append(digest(data, *extra_args))
                n_bytes += end - start
            yield pa.array(values, result_type)

    if manifest.through_spark:
        ranges = _fetch_with_spark(ranges, manifest.through_spark)
    else:
        ranges = ranges.repartition(n_tasks).withColumn(
            "_data", lit(None).cast("binary")
        )
    return ranges.withColumn(
        name, read_and_process("file_path", "start", "end", "_data", *inputs)
    ).drop("_data")


def small_files(manifest: Manifest) -> DataFrame:
    """Return one range per file that fits in a single chunk, including empty files."""
    return manifest.files.where(f"n_bytes <= {CHUNK_BYTES}").selectExpr(
        "file_path", "0L AS start", "n_bytes AS end"
    )


def large_files(manifest: Manifest) -> DataFrame:
    return manifest.files.where(col("n_bytes") > CHUNK_BYTES)


def has_large_files(manifest: Manifest) -> bool:
    return manifest.largest > CHUNK_BYTES


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into ranges of at most :data:`CHUNK_BYTES`, plus an empty final range flagged ``at_end``."""
    start_expr = f"explode(array_union(sequence(0L, n_bytes, {CHUNK_BYTES}), array(n_bytes))) AS start"
    end_expr = f"least(start + {CHUNK_BYTES}, n_bytes) AS end"
    return files.selectExpr("*", start_expr).selectExpr(
        "file_path", "start", end_expr, "start = n_bytes AS at_end"
    )


def propagate_chunk_states(
    manifest: Manifest,
    n_states: int,
    summarize_chunk: Callable[[bytes, int, int], tuple],
    fields: str,
) -> DataFrame:
    """Return the chunks of :func:`large_files`, each with its starting parser ``state`` and its summary.

    ``summarize_chunk(data, start, state)`` returns the state after a chunk, followed by the values of ``fields``.
    Each file starts in state 0, and its final state is that of its ``at_end`` chunk.
    """

    def summarize_all_states(data: bytes, start: int) -> list[tuple]:
        return [
            summarize_chunk(data, start, state)
            for state in range(n_states if start else 1)
        ]

    def resolve_start_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = 0
        for batch in batches:
            start_states = []
            for start, outcomes in zip(
                batch["start"].to_pylist(), batch["outcomes"].to_pylist()
            ):
                start_states.append(state if start else 0)
                state = outcomes[start_states[-1]]["next_state"]
            yield batch.append_column("state", pa.array(start_states, pa.int32()))

    outcomes_type = f"array<struct<next_state int, {fields}>>"
    summaries_df = read_ranges(
        manifest,
        split_into_chunks(large_files(manifest)),
        "outcomes",
        outcomes_type,
        summarize_all_states,
        "start",
    )
    sorted_df = summaries_df.repartition("file_path").sortWithinPartitions(
        "file_path", "start"
    )
    resolved_df = sorted_df.mapInArrow(
        resolve_start_states, f"{sorted_df.schema.toDDL()}, state int"
    )
    return resolved_df.selectExpr("*", "inline(array(outcomes[state]))").drop(
        "outcomes", "next_state"
    )


def _read(uri: str, start: int, end: int) -> bytes:
    if start == end:
        return b""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        data = file.read_at(end - start, start)
    if len(data) < end - start:
        raise OSError(f"{uri} has become shorter since it was listed")
    return data


def _fetch_with_spark(ranges: DataFrame, uris: list[str]) -> DataFrame:
    """Fetch ranges from a file system only Spark can open. Each file is read by one task and limited to 2 GB."""
    files = ranges.sparkSession.read.format("binaryFile").load(
        list(map(escape_glob, uris))
    )
    joined_df = ranges.join(
        files.selectExpr("path AS file_path", "content AS _content"),
        "file_path",
        "left",
    )
    slice_expr = "substring(_content, int(start) + 1, int(end - start))"
    error_expr = "raise_error(file_path || ' has a name that Spark does not read')"
    return joined_df.selectExpr(
        "* EXCEPT (_content)",
        f"if(start = end, X'', coalesce({slice_expr}, {error_expr})) AS _data",
    )
