"""Jobs that inventory folders to find files left missing or empty by a crashed writer or a failed copy.

They only use the file listing and never open a file, so they are cheap enough to run before every other job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    size,
    split,
    substring_index,
    when,
)

from holdfast.errors import IncompleteFolderError, require_columns, require_empty
from holdfast.operators.skew import join_skewed
from holdfast.sources.csv_files import to_file_name
from holdfast.sources.manifest import BOOKKEEPING, UNFINISHED, list_files, relative_to
from holdfast.sources.named_files import write_files
from holdfast.sources.outputs import Output, Tables, write_tables
from holdfast.sources.results import RESULT_NAME, RESULTS_FOLDER
from holdfast.sources.storage import Folder, frees_scratch, materialize, write_table

# The files expected in a dataset folder.
SPLIT_FILES = ("train.csv", "val.csv", "test.csv")

_PORTABLE_NAME_PATTERN = r"(?!\.)[A-Za-z0-9_.-]{1,200}"


def store_uploads(files: DataFrame, output: str) -> tuple[str, DataFrame]:
    """Write each ``(file_path, csv_text)`` row verbatim to a file, skipping rows with null text.

    Returns the root folder of the files and the rejected paths. A valid path has three portable segments, each of
    up to 200 ASCII letters, digits, ``_``, ``-`` or ``.``, with no leading ``.``. Paths must be unique.
    """
    require_columns(files, ["file_path", "csv_text"], "the uploads")
    is_portable = coalesce(
        col("file_path").rlike(rf"\A{'/'.join([_PORTABLE_NAME_PATTERN] * 3)}\z"),
        lit(False),
    )
    with Output(files.sparkSession, output).publish() as folder:
        texts = (
            files.where(is_portable)
            .selectExpr("file_path", "csv_text AS line")
            .where("line IS NOT NULL")
        )
        write_files(texts, ["file_path"], f"{folder}/files", str, line_end="")
        return f"{folder}/files", write_table(
            files.where(~is_portable).select("file_path"), f"{folder}/set_aside"
        )


@frees_scratch
def inventory_dataset_folders(
    spark: SparkSession,
    root: str,
    output: str,
    expected: Sequence[str] = SPLIT_FILES,
    strict: bool = False,
) -> Tables:
    """Check each ``<root>/<upload>/<dataset>`` folder for the ``expected`` files.

    Writes ``manifest`` (all paths and sizes), ``set_aside`` (paths outside any dataset folder) and ``inventory``.
    The inventory has one row per ``folder`` and existing or expected ``file_name``, with ``n_bytes`` and the first
    matching ``status``: ``missing``, ``empty``, ``extra`` or ``present``. A file may be a folder of part files,
    which counts as empty if any part is empty. ``folder_complete`` is true when all expected files are present.

    With ``strict``, a missing or empty file raises an error naming the file, and nothing is published.
    """
    return _publish_inventory(
        list_files(spark, [root], skipped=UNFINISHED).files,
        root,
        output,
        expected,
        strict,
    )


@frees_scratch
def inventory_result_folders(
    spark: SparkSession,
    root: str,
    output: str,
    runs: Sequence[str] = (),
    strict: bool = False,
) -> Tables:
    """Like :func:`inventory_dataset_folders`, but check dated folders for a result file from each of ``runs``."""
    expected = [RESULT_NAME.format(to_file_name(run)) for run in runs]
    return _publish_inventory(
        list_files(spark, [root], f"/{RESULTS_FOLDER}/").files,
        root,
        output,
        expected,
        strict,
    )


def _publish_inventory(
    files: DataFrame, root: str, output: str, expected: Sequence[str], strict: bool
) -> Tables:
    spark = files.sparkSession
    expected_names = lit(list(expected)).cast("array<string>")
    manifest = files.withColumn("file_path", relative_to(Folder(spark, root)))
    depth = size(split("file_path", "/"))
    is_marker = col("file_path").rlike(rf"(\A|/)({BOOKKEEPING})\z")
    folder_files = manifest.where((depth == 3) | (depth > 3) & ~is_marker)
    existing = folder_files.groupBy(
        substring_index("file_path", "/", 2).alias("folder"),
        split("file_path", "/")[2].alias("file_name"),
    ).agg(F.sum("n_bytes").alias("n_bytes"), F.min("n_bytes").alias("smallest"))
    is_expected = array_contains(expected_names, col("file_name"))
    status = (
        when(col("smallest") == 0, "empty")
        .when(is_expected, "present")
        .otherwise("extra")
    )
    existing = existing.withColumn("status", status).drop("smallest")

    folders = materialize(
        existing.groupBy("folder").agg(
            count("*").alias("n_files"),
            array_except(
                expected_names, collect_set(when(is_expected, col("file_name")))
            ).alias("absent"),
            (count_if(col("status") == "present") == len(set(expected))).alias(
                "folder_complete"
            ),
        )
    )
    columns = ["folder", "file_name", "n_bytes", "status", "folder_complete"]
    missing = folders.selectExpr(
        "*",
        "explode(absent) AS file_name",
        "bigint(NULL) AS n_bytes",
        "'missing' AS status",
    )
    inventory = join_skewed(
        existing, folders, ["folder"], "n_files", ["file_name"]
    ).select(columns)
    inventory = inventory.union(missing.select(columns))
    if strict:
        invalid = inventory.where("status IN ('missing', 'empty')")
        invalid_paths = invalid.select(
            concat_ws("/", "folder", "file_name").alias("file_path"), "status"
        ).where(~is_marker)
        require_empty(
            invalid_paths.orderBy("file_path"),
            IncompleteFolderError,
            f"files lacking in {root}",
        )
    with Output(spark, output).publish() as folder:
        unmatched_paths = manifest.where((depth < 3) & ~is_marker).select("file_path")
        return write_tables(
            folder, inventory=inventory, manifest=manifest, set_aside=unmatched_paths
        )
