"""Jobs that compare files by content to detect corrupt copies and duplicates.

Datasets, results and run folders are copied between machines. A file truncated at a record boundary is still valid
CSV, and a run folder overwritten by another run's is still well-formed, so readers would not detect either problem.

Files are hashed in chunks and only the digests are shuffled, so a file of any size is distributed across Spark
tasks. File sizes are compared first to avoid reading bytes that cannot affect the result.
"""

from hashlib import sha256
from struct import unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    expr,
    least,
    lit,
    nullif,
)

from holdfast.errors import IncompleteFolderError, require_empty
from holdfast.operators.skew import join_skewed
from holdfast.sources import byte_ranges
from holdfast.sources.manifest import BOOKKEEPING, Manifest, list_files, relative_to
from holdfast.sources.outputs import Output, Tables, write_tables
from holdfast.sources.storage import Folder, frees_scratch, materialize

_DIGEST_WORDS = 4
_STATUS_SQL = """
    CASE WHEN copy_bytes IS NULL THEN 'missing' WHEN source_bytes IS NULL THEN 'extra' WHEN differs THEN 'changed'
         WHEN copy_bytes < source_bytes THEN 'cut_short' WHEN copy_bytes > source_bytes THEN 'grown' ELSE 'same' END
"""


@frees_scratch
def verify_copy(
    spark: SparkSession,
    source: str,
    copy: str,
    output: str,
    strict: bool = False,
    skipped: str = BOOKKEEPING,
) -> Tables:
    """Compare two folders and write ``files``: relative ``file_path``, ``source_bytes``, ``copy_bytes``, ``status``.

    The status is ``missing`` (source only), ``extra`` (copy only) or ``changed`` (the overlapping bytes differ).
    Otherwise it is ``cut_short``, ``grown`` or ``same``, based on size. Names matching ``skipped`` are ignored.
    With ``strict``, a source file without an identical copy raises an error naming it, and nothing is published.
    """
    listings = [
        (Folder(spark, root), list_files(spark, [root], skipped=skipped))
        for root in (source, copy)
    ]
    source_df, copy_df = (
        manifest.files.select(
            relative_to(root).alias("file_path"), col("n_bytes").alias(size_col)
        )
        for (root, manifest), size_col in zip(listings, ["source_bytes", "copy_bytes"])
    )
    joined_df = materialize(source_df.join(copy_df, "file_path", "full"))

    def hash_overlap(root: Folder, manifest: Manifest) -> DataFrame:
        path = concat_ws("/", lit(root.uri()), nullif("file_path", lit("")))
        overlap_df = joined_df.dropna().select(
            path.alias("file_path"),
            least("source_bytes", "copy_bytes").alias("n_bytes"),
        )
        return _compute_digests(manifest, overlap_df).select(
            relative_to(root).alias("file_path"), "digest"
        )

    digests_df = hash_overlap(*listings[0]).union(hash_overlap(*listings[1]))
    comparison_df = digests_df.groupBy("file_path").agg(
        (F.min("digest") != F.max("digest")).alias("differs")
    )
    files_df = (
        joined_df.join(comparison_df, "file_path", "left")
        .withColumn("status", expr(_STATUS_SQL))
        .drop("differs")
    )
    if strict:
        files_df = materialize(files_df)
        mismatched_df = (
            files_df.where("status NOT IN ('same', 'extra')")
            .select("file_path", "status")
            .orderBy("file_path")
        )
        require_empty(
            mismatched_df, IncompleteFolderError, f"{copy} is no whole copy of {source}"
        )
    with Output(spark, output).publish() as folder:
        return write_tables(folder, files=files_df)


@frees_scratch
def find_duplicates(
    spark: SparkSession, root: str, output: str, skipped: str = BOOKKEEPING
) -> Tables:
    """Find non-empty files under ``root`` with identical content and list them in ``duplicates``.

    Each row has the relative ``file_path``, ``n_bytes``, its group's minimum path (``first_copy``) and the group
    size (``n_copies``). Group sizes may be heavily skewed. Names matching ``skipped`` are ignored.
    """
    manifest = list_files(spark, [root], skipped=skipped)

    def find_duplicates_by(files: DataFrame, key: str) -> DataFrame:
        groups_df = files.groupBy(key).agg(
            F.min("file_path").alias("first_copy"), count("*").alias("n_copies")
        )
        return join_skewed(
            files,
            materialize(groups_df.where("n_copies > 1")),
            [key],
            "n_copies",
            ["file_path"],
        )

    digests_df = _compute_digests(
        manifest, find_duplicates_by(manifest.files, "n_bytes")
    )
    relative_paths_df = materialize(
        digests_df.withColumn("file_path", relative_to(Folder(spark, root)))
    )
    duplicates_df = find_duplicates_by(relative_paths_df, "digest").select(
        "file_path", "n_bytes", "first_copy", "n_copies"
    )
    with Output(spark, output).publish() as folder:
        return write_tables(folder, duplicates=duplicates_df)


def _compute_digests(manifest: Manifest, files: DataFrame) -> DataFrame:
    """Compute the ``digest`` of the first ``n_bytes`` of each file, omitting files where ``n_bytes`` is zero.

    Each chunk is hashed with its offset, so the hashes can be partially aggregated in any order before the shuffle.
    """

    def hash_chunk(data: bytes, start: int) -> tuple[int, ...]:
        return unpack(f"<{_DIGEST_WORDS}q", sha256(start.to_bytes(8) + data).digest())

    chunks_df = byte_ranges.split_into_chunks(files).where("NOT at_end")
    hashed_df = byte_ranges.read_ranges(
        manifest, chunks_df, "words", "array<bigint>", hash_chunk, "start"
    )
    digest = array([bit_xor(col("words")[index]) for index in range(_DIGEST_WORDS)])
    return hashed_df.groupBy("file_path").agg(
        expr("sum(end - start) AS n_bytes"), digest.alias("digest")
    )
