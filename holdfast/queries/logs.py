"""Queries that parse, summarize and audit trainer logs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import log_audits, logs, states
from holdfast.plans import logs as jobs
from holdfast.sources.storage import scratch_path
from holdfast.sources.tables import read_table, read_texts


def trainer_log_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each run's latest valid trainer state into one row per log event."""
    return jobs.tidy_states(
        _read_states(spark, data_dir), scratch_path(spark, "tidy-log")
    )["log"]


def report_trainer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's settings and final metrics from its trainer states; also write its flattened log and fields."""
    return jobs.report_states(
        _read_states(spark, data_dir), scratch_path(spark, "state-report")
    )["report"]


def publish_run_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's flattened log to its own folder and read back all numeric values."""
    return jobs.publish_run_folders(
        _read_states(spark, data_dir), scratch_path(spark, "run-folders")
    )["cells"]


def logged_value_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON types per run and log field, to identify diverged runs and values dropped by flattening."""
    return states.profile_value_types(
        states.SavedStates.from_texts(_read_states(spark, data_dir)).entries()
    )


def log_available_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged values per run and field, to identify runs that were never evaluated."""
    return logs.count_logged_fields(_read_logs(spark, data_dir))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's settings with its final training and evaluation metrics."""
    return logs.build_run_report(
        read_table(spark, data_dir, "train_runs"),
        logs.get_final_snapshots(_read_logs(spark, data_dir)),
    )


def train_eval_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each evaluation loss with the latest training loss as of that step, and flag overfitting."""
    return logs.train_eval_gap(_read_logs(spark, data_dir))


def best_eval_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's best evaluation step and the gap between its final and lowest evaluation loss."""
    return logs.find_best_eval_step(_read_logs(spark, data_dir))


def epoch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training loss and tokens consumed per run and epoch."""
    return logs.epoch_summary(_read_logs(spark, data_dir))


def fit_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each run's training loss and extrapolate to twice the number of steps."""
    return logs.fit_loss_curves(_read_logs(spark, data_dir))


def duplicate_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with identical logs, a sign that one folder was copied over another."""
    return log_audits.find_duplicate_logs(_read_logs(spark, data_dir))


def log_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, restarts and missing steps in each run's log."""
    return log_audits.audit_log_continuity(
        _read_logs(spark, data_dir), read_table(spark, data_dir, "train_runs")
    )


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trainer_logs")


def _read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "trainer_states")
