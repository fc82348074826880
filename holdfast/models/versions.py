"""Content-based versions that distinguish checkpoints with the same name.

A version is the sum of the hashes of a checkpoint's parts, so it does not depend on their order, on how they are
partitioned, or on when and where they were saved.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from holdfast.session import run_concurrently
from holdfast.sources import byte_ranges
from holdfast.sources.manifest import list_files, relative_to
from holdfast.sources.storage import Folder, frees_scratch


def row_hash() -> Column:
    """Return a hash of the whole row, cast to a decimal wide enough to sum without overflow."""
    return xxhash64(to_json(struct("*"))).cast("decimal(28, 0)")


def version_from_hash_sum(hash_sum: Decimal | None) -> str:
    """Format a sum of :func:`row_hash` values as a 64-bit hex version string."""
    return f"{int(hash_sum or 0) % 2**64:016x}"


@frees_scratch
def folder_versions(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, str]:
    """Compute each run's version from the names and contents of its files. Executors read the files in chunks."""

    def compute_version(path: str) -> str:
        manifest = list_files(spark, [path])
        chunks = byte_ranges.split_into_chunks(manifest.files)
        digests = byte_ranges.read_ranges(
            manifest, chunks, "digest", "binary", lambda data: sha256(data).digest()
        )
        parts = digests.select(
            relative_to(Folder(spark, path)).alias("name"), "start", "digest"
        )
        return version_from_hash_sum(parts.agg(F.sum(row_hash())).first()[0])

    return dict(
        zip(
            paths,
            run_concurrently(
                spark, *[partial(compute_version, path) for path in paths.values()]
            ),
        )
    )
