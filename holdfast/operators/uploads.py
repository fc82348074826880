"""Validation and parsing of uploaded CSV files, each with its own header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    create_map,
    explode,
    lit,
    regexp_extract,
    size,
    when,
)

from holdfast.errors import MissingColumnsError, require_empty
from holdfast.functions import csv_text
from holdfast.functions.text import replace_values
from holdfast.operators.routing import is_registered
from holdfast.sources.csv_records import CsvFiles, select_columns
from holdfast.tasks import QA, STRESS, TASKS, Task, by_task

# Required columns for each job type.
REQUIREMENTS = {
    "qa": QA.columns,
    "stress": STRESS.columns,
    "mixed": ("dataset",),
    "inference": QA.inputs,
}

_FAULT_REASONS = {
    "empty": "no readable text",
    "not_utf8": "no readable text",
    "open_quote": "unclosed quote",
    "wide_record": "record wider than header",
}
_UPLOAD_PATH_PATTERN = r"\A[^/]+/([^/]+)/(train|val|test)\.csv\z"


def check_headers(
    files: DataFrame,
    requirements: Mapping[str, Sequence[str]] = REQUIREMENTS,
    strict: bool = False,
) -> DataFrame:
    """Report missing header columns per ``(file_path, csv_text)`` row and requirement. With ``strict``, raise on any."""
    requirements_map = create_map(
        *[
            lit(item)
            for name, columns in requirements.items()
            for item in (name, list(columns))
        ]
    )
    headers = files.select(
        "file_path",
        csv_text.parse_cells(csv_text.first_line("csv_text")).alias("header"),
    )
    checks = (
        headers.select("*", explode(requirements_map).alias("requirement", "columns"))
        .selectExpr(
            "file_path", "requirement", "array_except(columns, header) AS absent"
        )
        .selectExpr(
            "file_path",
            "requirement",
            "size(absent) = 0 AS passed",
            "array_join(absent, ',') AS missing",
        )
    )
    if strict:
        require_empty(
            checks.where("NOT passed").drop("passed"),
            MissingColumnsError,
            "files lack required columns",
        )
    return checks


def rejection_reason(required_cols: Column) -> Column:
    """Return the rejection reason for a file that is malformed or lacks ``required_cols``, or null if it is valid."""
    missing_cols = array_except(required_cols, "header")
    return when(
        col("status") != "ok", replace_values(col("status"), _FAULT_REASONS)
    ).when(
        size(missing_cols) > 0,
        concat(lit("missing columns: "), array_join(missing_cols, ",")),
    )


def find_rejected_files(csv: CsvFiles, tasks: Sequence[Task] = TASKS) -> DataFrame:
    """Return ``(file_path, reason, fault_line)`` for files that cannot be imported."""
    return (
        _with_upload_metadata(csv, tasks)
        .files.where("reason IS NOT NULL")
        .select("file_path", "reason", "fault_line")
    )


def parse_files(csv: CsvFiles, tasks: Sequence[Task] = TASKS) -> DataFrame:
    """Return one numbered, task-tagged row per record, skipping files reported by :func:`find_rejected_files`."""
    fields = list(dict.fromkeys(field for task in tasks for field in task.columns))
    records = select_columns(
        _with_upload_metadata(csv, tasks).where("reason IS NULL"),
        fields,
        "file_path",
        "task",
        "split",
    )

    def null_if_unused(field: str) -> Column:
        tasks_with_field = [task for task in tasks if field in task.columns]
        return when(is_registered(tasks_with_field), col(f"`{field}`")).alias(field)

    return records.select(
        "file_path",
        "row_no",
        col("task").alias("dataset"),
        "split",
        *map(null_if_unused, fields),
    )


def _with_upload_metadata(csv: CsvFiles, tasks: Sequence[Task]) -> CsvFiles:
    task, split = (
        regexp_extract("file_path", _UPLOAD_PATH_PATTERN, group) for group in (1, 2)
    )
    reason = (
        when(col("split") == "", "path is not UPLOAD/DATASET/SPLIT.csv")
        .when(~is_registered(tasks), "unknown dataset")
        .otherwise(
            rejection_reason(by_task(tasks, lambda task: lit(list(task.columns))))
        )
    )
    return csv.with_columns(task=task, split=split).with_columns(reason=reason)
