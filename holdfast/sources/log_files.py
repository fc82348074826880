"""Read and write tidy log files: CSVs with only the columns a run logged, so headers differ between runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    isnull,
    lit,
    map_keys,
    md5,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions import csv_text
from holdfast.operators.skew import join_skewed
from holdfast.session import parallelism
from holdfast.sources import csv_files
from holdfast.sources.csv_records import cells_of, select_columns
from holdfast.sources.manifest import COMPRESSED
from holdfast.sources.storage import materialize
from holdfast.sources.tables import LOG_FIELDS

# File names within a run's folder.
TIDY_LOG = "trainer_logs_tidy.csv"
FIELD_LIST = "available_columns.txt"

# Approximate minimum row count of the files shared by runs with the same columns.
ROWS_PER_FILE = 25_000

_ANY_CSV = rf"\.csv(?:{COMPRESSED})?\z"


def log_cells(
    logs_df: DataFrame, key_cols: Sequence[str] = ("log_id", "run")
) -> DataFrame:
    """Select ``key_cols`` and ``cells``, a map from each non-null field of a typed log row to its string value."""
    map_args = ", ".join(f"'{field}', string({field})" for field in LOG_FIELDS)
    return logs_df.selectExpr(
        *key_cols,
        f"map_filter(map({map_args}), (field, text) -> text IS NOT NULL) AS cells",
    )


def fields_by_run(entries_df: DataFrame) -> DataFrame:
    """Return each run's ``n_rows`` and the sorted ``fields`` that occur in the ``cells`` of its entries."""
    field_sets_df = entries_df.groupBy("run", map_keys("cells").alias("fields")).count()
    return field_sets_df.groupBy("run").agg(
        F.sum("count").alias("n_rows"),
        expr("sort_array(array_distinct(flatten(collect_set(fields)))) AS fields"),
    )


def fields_in_log_order(entries_df: DataFrame) -> DataFrame:
    """Like :func:`fields_by_run`, but order the fields by the first ``entry_no`` they occur in, then by name."""
    by_field_set = entries_df.groupBy(
        "run", sort_array(map_keys("cells")).alias("fields")
    )
    first_seen_df = by_field_set.agg(
        count("*").alias("n_rows"), F.min("entry_no").alias("first")
    )
    ordered_fields_expr = "array_distinct(flatten(sort_array(collect_list(struct(first, fields))).fields)) AS fields"
    return first_seen_df.groupBy("run").agg(
        F.sum("n_rows").alias("n_rows"), expr(ordered_fields_expr)
    )


def write_run_folders(entries_df: DataFrame, fields: DataFrame, root: str) -> None:
    """Write a folder with a tidy log and a field list for each run in the materialized table ``fields``.

    Runs with no fields are skipped.
    """
    headers_df = fields.where("size(fields) > 0").selectExpr(
        "run", "fields AS header", "n_rows AS n_records"
    )
    joined_df = join_skewed(entries_df, headers_df, ["run"], "n_records", ["entry_no"])
    cells = transform("header", lambda field: try_element_at("cells", field)).alias(
        "cells"
    )
    log_df = joined_df.select(
        _run_path_segments(TIDY_LOG),
        "n_records",
        "header",
        col("entry_no").alias("row_no"),
        cells,
    )
    field_list_df = headers_df.select(
        _run_path_segments(FIELD_LIST), posexplode("header").alias("order", "line")
    )
    csv_files.write_lines(
        csv_files.record_lines(log_df).unionByName(field_list_df), root
    )


def read_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(run, row_no, column_no, field, value)`` per non-empty cell written by :func:`write_run_folders`."""
    records_df = csv_files.read_written(spark, root).records()
    cells = posexplode(
        zip_with("header", cells_of(), lambda field, value: array(field, value))
    )
    cells_df = records_df.select(
        "segments", "row_no", cells.alias("column_no", "cell")
    ).where("cell[1] IS NOT NULL")
    return cells_df.selectExpr(
        "segments[0] AS run",
        "row_no",
        "column_no",
        "cell[0] AS field",
        "cell[1] AS value",
    )


def write_log_files(entries_df: DataFrame, fields: DataFrame, folder: str) -> None:
    """Write each entry's key columns and ``cells`` as CSV, using the headers from :func:`fields_by_run`.

    Runs with the same columns share files to avoid the small files problem. Large groups span several files.
    """
    key_cols = [name for name in entries_df.columns if name != "cells"]
    n_tasks = parallelism(entries_df.sparkSession)
    runs_df = fields.withColumn("fields", array_except("fields", lit(key_cols)))
    runs_df = runs_df.withColumn("log", md5(to_json("fields")))
    file_counts_df = runs_df.groupBy("log").agg(
        expr(f"least(ceil(sum(n_rows) / {ROWS_PER_FILE}), {n_tasks}) AS n_files")
    )
    joined_df = join_skewed(
        entries_df,
        materialize(runs_df.join(file_counts_df, "log")),
        ["run"],
        "n_rows",
        key_cols,
    )

    key_strings = array(*[col(key).cast("string") for key in key_cols])
    values = concat(
        key_strings, transform("fields", lambda field: try_element_at("cells", field))
    )
    name = format_string("log-%s-%d.csv", "log", pmod(xxhash64(*key_cols), "n_files"))
    sort_key = struct(*dict.fromkeys(["run", *key_cols])).alias("order")
    lines_df = joined_df.select(
        array(name).alias("segments"),
        sort_key,
        "fields",
        csv_text.format_record(values).alias("line"),
    )
    is_first_row = expr("row_number() OVER (PARTITION BY segments ORDER BY order) = 1")
    header = when(is_first_row, csv_text.format_record(concat(lit(key_cols), "fields")))
    csv_files.write_lines(
        lines_df.withColumn("line", concat_ws("\n", header, "line")), folder
    )


def read_log_files(
    spark: SparkSession, folder: str, position: str = "log_id", pattern: str = _ANY_CSV
) -> DataFrame:
    """Read all tidy logs under ``folder``, compressed or not, into one typed table, matching columns by name.

    If a file has no ``run`` column, its folder name is used as the run. If it has no ``position``
    column, its rows are given increasing numbers in file order.
    """
    table_key_cols = {
        "folder": csv_files.extract_name_from_path(
            r"/([^/]+)/(?:[^/]+\.csv/part-)?[^/]+\z"
        )
    }
    csv = csv_files.read_tables(spark, [folder], table_key_cols, pattern)
    records_df = select_columns(csv, [position, "run", *LOG_FIELDS], "folder")
    folder_name = when(isnull(position), col("folder"))
    return records_df.withColumn(
        "run", coalesce("run", folder_name, lit(""))
    ).selectExpr(
        f"coalesce(bigint({position}), row_no) AS {position}",
        "run",
        "coalesce(try_cast(step AS bigint), bigint(double(step))) AS step",
        *[f"double({field}) AS {field}" for field in LOG_FIELDS if field != "step"],
    )


def _run_path_segments(name: str) -> Column:
    return array("run", lit(name)).alias("segments")
