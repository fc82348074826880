"""Streaming jobs, each run until it has processed all available files in its source table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.queries import inputs
from holdfast.sources.storage import scratch_path
from holdfast.sources.tables import SCHEMAS, read_tasks, table_path
from holdfast.streaming.answers import AnswerStreamJob, PredictionStreamJob
from holdfast.streaming.corpus import CorpusStreamJob
from holdfast.streaming.monitors import HourlyProgress, LogSnapshots
from holdfast.streaming.runtime import await_streams, read_parquet_stream
from holdfast.streaming.scoreboard import Scoreboard


def stream_build_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus from all ingested train and validation rows with a known dataset tag."""
    job = CorpusStreamJob(spark, scratch_path(spark, "live-corpus"))
    await_streams(
        job.follow(
            _read_table_stream(spark, data_dir, "mixed_examples"),
            read_tasks(spark, data_dir),
        )
    )
    return job.corpus()


def stream_generate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answers of checkpoint ``stress-replay`` to all arrived test examples."""
    qa_task, _ = read_tasks(spark, data_dir)
    job = PredictionStreamJob(spark, scratch_path(spark, "live-predictions"))
    examples = _read_table_stream(spark, data_dir, "qa_examples")
    await_streams(
        job.follow(
            examples, inputs.checkpoints(spark, data_dir), "stress-replay", task=qa_task
        )
    )
    return job.results.read()


def stream_extract_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest answer per run and example from all ingested generations."""
    job = AnswerStreamJob(spark, scratch_path(spark, "live-answers"))
    await_streams(job.follow(_read_table_stream(spark, data_dir, "generations")))
    return job.answers.read()


def stream_run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoreboard after processing all available predictions."""
    scoreboard = Scoreboard(spark, scratch_path(spark, "scoreboard"))
    predictions = _read_table_stream(spark, data_dir, "predictions")
    await_streams(
        scoreboard.follow(
            predictions,
            inputs.read_gold(spark, data_dir),
            inputs.read_families(spark, data_dir),
        )
    )
    return scoreboard.read()


def stream_hourly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unusable answers per run and hour across all ingested predictions."""
    job = HourlyProgress(spark, scratch_path(spark, "hourly-progress"))
    await_streams(job.follow(_read_table_stream(spark, data_dir, "predictions")))
    return job.hours.read()


def stream_log_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest training and evaluation snapshot from all ingested log rows."""
    job = LogSnapshots(spark, scratch_path(spark, "log-snapshots"))
    await_streams(job.follow(_read_table_stream(spark, data_dir, "trainer_logs")))
    return job.snapshots.read()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name), SCHEMAS[name])
