"""Read and write result folders, which hold one CSV table per dated batch and run."""

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources import csv_files
from holdfast.sources.csv_files import to_file_name
from holdfast.sources.csv_records import CsvFiles, select_columns
from holdfast.sources.storage import Folder

# A run's result is stored at ``<batch>/result_from_server/result_<run>.csv``.
RESULTS_FOLDER = "result_from_server"
RESULT_NAME = "result_{}.csv"

_COMPLETION_MARKER = "_COMPLETE-{}-{}"
_PATH_PATTERN = rf"/([^/]+)/{RESULTS_FOLDER}/result_([^/]+){csv_files.TABLE_ENDING}"


def result_path(batch: str, run: str) -> str:
    """Return a result's path relative to the root of the batch folders."""
    return f"{to_file_name(batch)}/{RESULTS_FOLDER}/{RESULT_NAME.format(to_file_name(run))}"


def write_results(
    results_df: DataFrame, root: str, sort_columns: Sequence[str] = ()
) -> None:
    """Write new batch folders with one result per ``batch`` and ``run``, sorted by but omitting ``sort_columns``."""
    sorted_df = results_df.orderBy("batch", "run", *sort_columns).drop(*sort_columns)
    csv_files.write_csv_tables(sorted_df, ["batch", "run"], root, result_path)


def is_result_complete(
    spark: SparkSession, root: str, batch: str, run: str, input_fingerprint: str
) -> bool:
    """Return whether a result was marked complete for ``input_fingerprint`` and its size has not changed since."""
    result = Folder(spark, root) / result_path(batch, run)
    return (
        result.exists()
        and (
            result / _COMPLETION_MARKER.format(input_fingerprint, result.size())
        ).exists()
    )


def mark_result_complete(
    spark: SparkSession, root: str, batch: str, run: str, input_fingerprint: str
) -> None:
    result = Folder(spark, root) / result_path(batch, run)
    if result.exists():
        result.write_text(
            _COMPLETION_MARKER.format(input_fingerprint, result.size()), ""
        )


def set_aside(spark: SparkSession, root: str, batch: str, run: str) -> None:
    """Move any existing result to the batch's ``_superseded`` folder so that a new one can be written."""
    result = Folder(spark, root) / result_path(batch, run)
    if result.exists():
        archive_path = f"{to_file_name(batch)}/_superseded/{uuid4().hex}/{result.path.rpartition('/')[2]}"
        result.move_to(Folder(spark, root) / archive_path)


def scan_results(
    spark: SparkSession, root: str, batch: str, runs: Iterable[str], schema: StructType
) -> DataFrame:
    """Read ``run`` and the ``schema`` columns from results written by :func:`write_results`, in no particular order."""
    results = [Folder(spark, root) / result_path(batch, run) for run in runs]
    df = csv_files.read_back(
        spark, [result.path for result in results if result.exists()], schema
    )
    return df.select(
        csv_files.extract_name_from_path(
            _PATH_PATTERN, 2, csv_files.scanned_path()
        ).alias("run"),
        "*",
    )


def read_result_files(
    spark: SparkSession, root: str, batch: str | None = None
) -> CsvFiles:
    """Read the result files of one batch, or of all batches, tagging each with its ``batch`` and ``run``.

    Files may be compressed and have arbitrary columns; ids are optional. A file that is empty, malformed or missing
    the ``prediction`` column fails the job with an error that names the file.
    """
    folder = root if batch is None else f"{root}/{to_file_name(batch)}/{RESULTS_FOLDER}"
    path_columns = {
        "batch": csv_files.extract_name_from_path(_PATH_PATTERN, 1),
        "run": csv_files.extract_name_from_path(_PATH_PATTERN, 2),
    }
    return csv_files.require_header(
        csv_files.read_tables(spark, [folder], path_columns, _PATH_PATTERN),
        ["prediction"],
    )


def result_rows(result_files: CsvFiles) -> DataFrame:
    """Select ``(batch, run, row_no, example_id, prediction)`` from the output of :func:`read_result_files`."""
    df = select_columns(result_files, ["example_id", "prediction"], "batch", "run")
    return df.withColumn("example_id", df["example_id"].try_cast("bigint"))


def read_results(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """Read the result rows of one batch, or of all batches."""
    return result_rows(read_result_files(spark, root, batch))
