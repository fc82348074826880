"""Distributed file listing: the executors build a table of the files under a set of paths.

Spark's own listing goes through the driver, and skips zero-byte files and any path with a component that starts
with ``_`` or ``.``. An empty file can indicate a crashed writer, so this library's readers start from a manifest
instead, which excludes only the names that match :data:`BOOKKEEPING`.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, substr, zeroifnull

from holdfast.session import create_local_df, parallelism
from holdfast.sources.filesystem import resolve_filesystem, tasks_can_open
from holdfast.sources.storage import Folder, materialize

# Non-data names. UNFINISHED matches checksum files and incomplete writes; BOOKKEEPING adds markers and internal folders.
UNFINISHED = r"\..*\.crc|_(draft|staging)-[0-9a-f]{32}"
BOOKKEEPING = rf"{UNFINISHED}|_SUCCESS|_COMPLETE(-[0-9a-f]+)*|_temporary|_superseded|_generations|\.DS_Store"

# File extensions of compressed files.
COMPRESSED = r"\.(?:gz|bz2|xz|zst)(?![\s\S])"

# Maximum number of folders a task lists per input folder. The rest are returned to be redistributed across tasks.
FOLDERS_PER_WALK = 256

_FILES_PER_BATCH = 10_000
_SCHEMA = "file_path string, n_bytes bigint"


@dataclass(frozen=True)
class Manifest:
    """A file listing. ``files`` is a materialized table of each absolute ``file_path`` and its ``n_bytes``.

    The totals are used to size jobs. ``through_spark`` is None unless tasks cannot open the files directly, in which
    case it holds all their paths, as listed by the driver. Once the ``n_compressed`` files have been decompressed,
    ``unpacked_in`` is the folder that contains the decompressed copies.
    """

    files: DataFrame
    n_files: int
    n_bytes: int
    largest: int
    n_compressed: int
    through_spark: list[str] | None = None
    unpacked_in: str | None = None


def list_files(
    spark: SparkSession,
    paths: Sequence[str],
    pattern: str = "",
    skipped: str = BOOKKEEPING,
) -> Manifest:
    """List the files at or under ``paths`` whose absolute path contains a match for ``pattern``.

    Raises ``FileNotFoundError`` if a path is missing. Files and folders whose name fully matches ``skipped`` are
    excluded. Subfolders are distributed across tasks, but any single folder is listed by one task.
    """
    roots = [Folder(spark, path) for path in paths]
    if missing_paths := [root.path for root in roots if not root.exists()]:
        raise FileNotFoundError(f"{missing_paths[0]} does not exist")
    uris = [root.uri() for root in roots]
    wanted = col("file_path").rlike(pattern)
    if not all(map(tasks_can_open, uris)):
        return _list_files_on_driver(spark, roots, wanted, skipped)

    level_dfs, level_metrics = [], []
    pending_df = create_local_df(spark, [(uri,) for uri in uris], "file_path string")
    is_folder = isnull("n_bytes")
    while not level_metrics or level_metrics[-1]["folders"]:
        entries_df = pending_df.mapInArrow(partial(_walk, skipped=skipped), _SCHEMA)
        observation = Observation()
        size_aggs = [
            zeroifnull(agg_fn("n_bytes")).alias(name)
            for name, agg_fn in (("bytes", F.sum), ("largest", F.max))
        ]
        count_aggs = [
            count_if(is_folder).alias("folders"),
            count("n_bytes").alias("files"),
        ]
        count_aggs.append(
            count_if(~is_folder & col("file_path").rlike(COMPRESSED)).alias(
                "compressed"
            )
        )
        level_dfs.append(
            materialize(
                entries_df.where(is_folder | wanted).observe(
                    observation, *count_aggs, *size_aggs
                )
            )
        )
        level_metrics.append(observation.get)
        pending_df = (
            level_dfs[-1]
            .where(is_folder)
            .select("file_path")
            .repartition(parallelism(spark), "file_path")
        )
    n_files, n_bytes, n_compressed = (
        sum(metrics[name] for metrics in level_metrics)
        for name in ("files", "bytes", "compressed")
    )
    max_file_size = max(metrics["largest"] for metrics in level_metrics)
    return Manifest(
        reduce(DataFrame.union, level_dfs).where(~is_folder),
        n_files,
        n_bytes,
        max_file_size,
        n_compressed,
    )


def resolve_readable_path(uri: str, unpacked_in: str | None) -> str:
    """Return the path of a listed file's decompressed copy, or ``uri`` if it has none."""
    return (
        f"{unpacked_in}/{sha256(uri.encode()).hexdigest()}"
        if unpacked_in and re.search(COMPRESSED, uri)
        else uri
    )


def relative_to(root: Folder, path: str = "file_path") -> Column:
    """Return a listed path relative to ``root``, without a leading slash."""
    return substr(path, lit(len(root.uri().rstrip("/")) + 2))


def _walk(batches: Iterator[pa.RecordBatch], skipped: str) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for top in batch[0].to_pylist()
        for entry in _list_entries(top, skipped)
    )
    for entry_batch in batched(entries, _FILES_PER_BATCH):
        uris, sizes = zip(*entry_batch)
        yield pa.record_batch(
            {"file_path": uris, "n_bytes": pa.array(sizes, pa.int64())}
        )


def _list_entries(top: str, skipped: str) -> Iterator[tuple[str, int | None]]:
    """Yield ``(uri, size)`` for each file, and ``(uri, None)`` for each folder that still needs to be listed."""
    filesystem, path = resolve_filesystem(top)
    if (info := filesystem.get_file_info(path)).is_file:
        yield top, info.size
        return
    pending_folders = deque([""])
    for _ in range(FOLDERS_PER_WALK):
        subpath = pending_folders.popleft()
        for info in filesystem.get_file_info(FileSelector(path + subpath)):
            if re.fullmatch(skipped, info.base_name):
                continue
            if info.type == FileType.Directory:
                pending_folders.append(f"{subpath}/{info.base_name}")
            elif info.is_file:
                yield f"{top}{subpath}/{info.base_name}", info.size
        if not pending_folders:
            return
    yield from ((top + subpath, None) for subpath in pending_folders)


def _list_files_on_driver(
    spark: SparkSession, roots: Sequence[Folder], wanted: Column, skipped: str
) -> Manifest:
    entries = [entry for root in roots for entry in root.files(skipped)]
    files_df = materialize(create_local_df(spark, entries, _SCHEMA).where(wanted))
    sizes = dict(files_df.collect())
    n_compressed = sum(bool(re.search(COMPRESSED, uri)) for uri in sizes)
    return Manifest(
        files_df,
        len(sizes),
        sum(sizes.values()),
        max(sizes.values(), default=0),
        n_compressed,
        list(sizes),
    )
