"""Queries that extract, align and score answers."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import lineage, positions, profiles, scoring
from holdfast.operators.leaderboard import build_leaderboard
from holdfast.plans.scoring import AnswerStore, score_generations, score_result_files
from holdfast.queries import inputs
from holdfast.session import run_concurrently
from holdfast.sources.storage import scratch_path
from holdfast.sources.tables import read_table, read_texts
from holdfast.tasks import QA

_MERGE_INCREMENTS = 3


def retention_from_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary metrics: each run's first-task accuracy and its retention relative to its parent."""
    return score_generations(
        read_texts(spark, data_dir, "generations"),
        read_table(spark, data_dir, "qa_examples"),
        inputs.read_families(spark, data_dir),
        scratch_path(spark, "retention"),
    )["scores"]


def extract_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer from each raw generation, both verbatim and normalized (letters mapped to labels)."""
    extracted = scoring.extract_predictions(read_texts(spark, data_dir, "generations"))
    answers = extracted.select(
        "generation_id", "run", "example_id", "prediction"
    ).distinct()
    return answers.withColumn("normalized", QA.normalize("prediction"))


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's answers to the gold set on ``example_id``, keeping unmatched rows from both sides."""
    return scoring.align_with_gold(
        inputs.read_predictions(spark, data_dir), inputs.read_gold(spark, data_dir)
    )


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy from its latest answers."""
    gold = inputs.read_gold(spark, data_dir)
    return scoring.compute_run_accuracy(
        inputs.load_graded_answers(spark, data_dir, gold), gold
    )


def retention_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and retention (its accuracy divided by its parent's)."""
    gold = inputs.read_gold(spark, data_dir)
    return scoring.compute_run_retention(
        inputs.load_graded_answers(spark, data_dir, gold),
        gold,
        inputs.read_families(spark, data_dir),
    )


def score_result_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each result file by row position and compute its retention within the same dated batch."""
    results, gold = _load_numbered_inputs(spark, data_dir, "prediction")
    counts = profiles.prediction_counts(
        inputs.read_predictions(spark, data_dir), "prediction_id"
    )
    families = inputs.read_families(spark, data_dir)
    output_path = scratch_path(spark, "scores")
    return score_result_files(
        results, gold, families, output_path, prediction_counts=counts
    )["scores"]


def result_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each result file for missing, extra, duplicate or misaligned rows that would distort positional scoring."""
    results, gold = _load_numbered_inputs(spark, data_dir, "example_id")
    return positions.audit_files(results, gold)


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each result file's normalized predictions by descending frequency."""
    counts = profiles.prediction_counts(
        inputs.read_predictions(spark, data_dir), "prediction_id"
    )
    return profiles.rank_counts(counts, positions.RESULT_FILE_KEYS, "prediction")


def upsert_result_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dated batches incrementally and return the latest answer for each run and example."""
    predictions = inputs.read_predictions(spark, data_dir)
    batches = sorted(
        row.batch for row in predictions.select("batch").distinct().collect()
    )
    chunk_size = max(1, ceil(len(batches) / _MERGE_INCREMENTS))
    store = AnswerStore(spark, scratch_path(spark, "answers"))
    for start in range(0, len(batches), chunk_size):
        store.merge(predictions, batches[start : start + chunk_size])
    return store.answers.read()


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the family and parent of every run that was scored or trained."""
    return lineage.build_run_lineage(
        _load_known_runs(spark, data_dir), inputs.read_families(spark, data_dir)
    )


def lineage_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's lineage until it reaches the base model, an unknown family or a cycle."""
    return lineage.build_lineage_chains(
        _load_known_runs(spark, data_dir), inputs.read_families(spark, data_dir)
    )


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by accuracy, alongside the majority-class baseline and their final training metrics."""
    logs = read_table(spark, data_dir, "trainer_logs")
    train_runs = read_table(spark, data_dir, "train_runs")
    return build_leaderboard(
        run_accuracy(spark, data_dir),
        inputs.read_gold(spark, data_dir),
        logs,
        train_runs,
    )


def approx_frequent_stray_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's most frequent invalid answers using a sketch."""
    return profiles.find_frequent_invalid_answers(
        inputs.read_predictions(spark, data_dir)
    )


def approx_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's test-set coverage using a sketch."""
    return profiles.estimate_coverage(
        inputs.read_predictions(spark, data_dir), inputs.read_gold(spark, data_dir)
    )


def _load_numbered_inputs(
    spark: SparkSession, data_dir: str, column: str
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: positions.number_results(
            inputs.read_predictions(spark, data_dir), column
        ),
        lambda: positions.number_gold(inputs.read_gold(spark, data_dir)),
    )


def _load_known_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.get_known_runs(
        inputs.read_predictions(spark, data_dir),
        read_table(spark, data_dir, "train_runs"),
    )
