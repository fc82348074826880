"""Jobs that turn saved trainer states into logs and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from holdfast.operators import logs, states
from holdfast.operators.states import SavedStates
from holdfast.session import run_concurrently
from holdfast.sources import log_files
from holdfast.sources.csv_files import file_name
from holdfast.sources.outputs import Output, Tables, write_tables
from holdfast.sources.state_files import read_state_files
from holdfast.sources.storage import (
    frees_scratch,
    materialize,
    scratch_scope,
    write_table,
)


@frees_scratch
def tidy_states(saved: DataFrame, output: str) -> Tables:
    """Write each run's latest readable history to the typed ``log`` table, and unreadable states to ``quarantine``."""
    parsed = SavedStates.from_texts(saved)
    with Output(saved.sparkSession, output).publish() as folder:
        return write_tables(
            folder,
            log=states.tidy_log(parsed.entries()),
            quarantine=parsed.unreadable(),
        )


def publish_run_folders(saved: DataFrame, output: str) -> Tables:
    """Write ``RUN/trainer_logs_tidy.csv`` and ``RUN/available_columns.txt`` over each run's numeric fields.

    Returns the ``cells`` of those logs as read back. A run without a readable state or any number gets no folder.
    """
    spark = saved.sparkSession
    with scratch_scope(spark), Output(spark, output).publish() as folder:
        cells = materialize(
            states.extract_numeric_cells(SavedStates.from_texts(saved).entries())
        )
        log_files.write_run_folders(
            cells, materialize(log_files.fields_in_log_order(cells)), folder
        )
    return {
        "cells": log_files.read_run_folders(spark, folder).withColumn(
            "value", col("value").cast("double")
        )
    }


@frees_scratch
def report_states(saved: DataFrame, output: str) -> Tables:
    """Write the ``report``, each run's logged ``fields``, and a ``quarantine`` table of unreadable states.

    Each run gets a folder in ``tidy_logs`` with a CSV of every field it logged, including unknown fields. The
    ``location`` column of ``fields`` holds the path to that file.
    """
    return _publish_report(SavedStates.from_texts(saved), output)


@frees_scratch
def report_run_folders(spark: SparkSession, root: str, output: str) -> Tables:
    """Like :func:`report_states`, but read state files of any size from the run folders under ``root``."""
    return _publish_report(read_state_files(spark, root), output)


def _publish_report(parsed: SavedStates, output: str) -> Tables:
    spark = parsed.states.sparkSession
    latest_states = parsed.newest()
    entries = parsed.entries()

    def write_logs(folder: str) -> Tables:
        cells = materialize(states.extract_entry_cells(entries))
        run_fields = log_files.fields_by_run(cells).where("size(fields) > 0")
        location = concat(
            lit("tidy_logs/"), file_name(col("run")), lit(f"/{log_files.TIDY_LOG}")
        )
        runs = latest_states.select("run", "n_entries").join(
            run_fields.withColumn("location", location), "run", "left"
        )
        columns = [
            "run",
            "n_entries AS n_rows",
            "coalesce(fields, array()) AS fields",
            "location",
        ]
        fields = write_table(runs.selectExpr(*columns), f"{folder}/fields")
        log_files.write_run_folders(cells, fields, f"{folder}/tidy_logs")
        return {"fields": fields}

    def write_report(folder: str) -> Tables:
        report = logs.build_run_report(
            latest_states,
            logs.get_final_snapshots(states.tidy_log(entries), "entry_no"),
        )
        return write_tables(folder, report=report, quarantine=parsed.unreadable())

    with Output(spark, output).publish() as folder:
        fields, report = run_concurrently(
            spark, lambda: write_logs(folder), lambda: write_report(folder)
        )
    return report | fields
