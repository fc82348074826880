"""Decompress files so that they can be read by byte range.

Compressed streams are not splittable, so a single task decompresses each file to scratch space, one block at a
time. Downstream steps then read the copy in parallel, like any other file.
"""

import bz2
import gzip
import io
import lzma
import zlib
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, regexp_replace, struct

from holdfast.session import parallelism
from holdfast.sources.filesystem import resolve_filesystem, tasks_can_open
from holdfast.sources.manifest import COMPRESSED, Manifest, resolve_readable_path
from holdfast.sources.storage import Folder, materialize, scratch_path

_OPENERS = {
    "gz": gzip.open,
    "bz2": bz2.open,
    "xz": lzma.open,
    "zst": partial(pa.CompressedInputStream, compression="zstd"),
}
_BLOCK_BYTES = 4 << 20
_BYTES_PER_TASK = 32 << 20


def deduplicate_compressed_files(manifest: Manifest) -> Manifest:
    """Return ``manifest`` without redundant compressed copies, so that no table is read twice.

    A file or folder named ``train.csv`` takes precedence over ``train.csv.gz``. If only compressed copies exist,
    the first by name is kept.
    """
    if not manifest.n_compressed:
        return manifest
    files = manifest.files
    is_compressed = col("file_path").rlike(COMPRESSED)
    existing_paths = files.select(
        explode(array("file_path", regexp_replace("file_path", r"/[^/]*\z", ""))).alias(
            "name"
        )
    )
    compressed_by_name = files.where(is_compressed).groupBy(
        regexp_replace("file_path", COMPRESSED, "").alias("name")
    )
    deduplicated_df = compressed_by_name.agg(
        F.min(struct(*files.columns)).alias("file")
    ).join(existing_paths.distinct(), "name", "left_anti")
    return replace(
        manifest,
        files=files.where(~is_compressed).union(
            materialize(deduplicated_df.select("file.*"))
        ),
    )


def decompress_files(manifest: Manifest) -> tuple[Manifest, DataFrame]:
    """Decompress files to scratch space and return the updated manifest and the ``file_path`` of each corrupt file.

    The updated manifest has the decompressed sizes and excludes corrupt files. The codec is inferred from the file
    extension, and zero-byte files are kept as empty files. Decompression is skipped unless tasks can open both the
    source files and the scratch space.
    """
    spark = manifest.files.sparkSession
    needs_decompression = col("file_path").rlike(COMPRESSED) & (col("n_bytes") > 0)
    folder = Folder(spark, scratch_path(spark, "unpacked"))
    if (
        not manifest.n_compressed
        or manifest.through_spark
        or not tasks_can_open(folder.uri())
    ):
        return manifest, manifest.files.select("file_path").limit(0)

    n_tasks = min(
        manifest.n_compressed,
        max(parallelism(spark), manifest.n_bytes // _BYTES_PER_TASK),
    )
    decompress = partial(_decompress_batches, folder.create().uri())
    decompressed_df = materialize(
        manifest.files.where(needs_decompression)
        .repartition(n_tasks)
        .mapInArrow(decompress, manifest.files.schema)
    )
    files = manifest.files.where(~needs_decompression).union(
        decompressed_df.where("n_bytes IS NOT NULL")
    )
    totals = files.selectExpr(
        "count(*) AS n_files",
        "zeroifnull(sum(n_bytes)) AS n_bytes",
        "zeroifnull(max(n_bytes)) AS largest",
    )
    updated_manifest = replace(
        manifest,
        files=files,
        n_compressed=0,
        unpacked_in=folder.uri(),
        **totals.first().asDict(),
    )
    return updated_manifest, decompressed_df.where("n_bytes IS NULL").select(
        "file_path"
    )


def _decompress_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [
            _decompress_file(uri, folder) for uri in batch["file_path"].to_pylist()
        ]
        yield pa.record_batch(
            {"file_path": batch["file_path"], "n_bytes": pa.array(sizes, pa.int64())}
        )


def _decompress_file(uri: str, folder: str) -> int | None:
    """Decompress one file and return its decompressed size, or None if it is corrupt.

    Output goes to a temporary file that is moved into place when complete, so retries are safe.
    """
    (source_fs, source_path), (scratch_fs, output_path) = resolve_filesystem(
        uri
    ), resolve_filesystem(resolve_readable_path(uri, folder))
    temp_path = f"{output_path}-{uuid4().hex}"
    size = 0
    with source_fs.open_input_stream(
        source_path, compression=None
    ) as input_file, scratch_fs.open_output_stream(temp_path) as output_file:
        stream = _OPENERS[uri.rpartition(".")[2]](_StorageReader(input_file, uri))
        while block := _read_next_block(stream):
            size += output_file.write(block)
    if block is None:
        scratch_fs.delete_file(temp_path)
        return None
    scratch_fs.move(temp_path, output_path)
    return size


def _read_next_block(stream: io.IOBase) -> bytes | None:
    try:
        return stream.read(_BLOCK_BYTES)
    except (OSError, EOFError, zlib.error, lzma.LZMAError):
        return None


class _StorageReader(io.RawIOBase):
    """File wrapper that re-raises storage failures as ``RuntimeError``.

    Decoders raise ``OSError`` for corrupt data, so storage failures need a different exception type.
    """

    def __init__(self, file: pa.NativeFile, uri: str):
        self._file, self._uri = file, uri

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise RuntimeError(f"could not read {self._uri}") from error
