"""Profiling statistics for datasets and results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
)

from holdfast.functions.answers import normalize_answer
from holdfast.functions.numbers import row_count
from holdfast.functions.text import null_to_empty
from holdfast.operators.bitmaps import count_distinct
from holdfast.operators.ordering import number_sorted_rows
from holdfast.operators.positions import RESULT_FILE_KEYS
from holdfast.tasks import QA, Task, normalize_task_tag

# A theta sketch of 2^14 hashes has a standard error of 0.8 percent. Unlike Spark's HLL sketch, its
# estimate depends only on the set of values, not on their order or partitioning.
_DISTINCT_SKETCH_BITS = 14


def split_shares(examples: DataFrame) -> DataFrame:
    """Return the row count per dataset and split, and each split's share of its dataset."""
    sizes = examples.groupBy("dataset", "split").agg(count("*").alias("n_rows"))
    totals = sizes.groupBy("dataset").agg(F.sum("n_rows").alias("n_total"))
    return sizes.join(totals, "dataset").selectExpr("*", "n_rows / n_total AS share")


def compute_dataset_sizes(examples: DataFrame) -> DataFrame:
    """Return the row count per dataset across all splits."""
    return examples.groupBy("dataset").agg(count("*").alias("n_rows"))


def rank_counts(counts: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add each value's ``share`` of its group's ``n_rows`` and its rank by descending frequency (``place``)."""
    ranked = number_sorted_rows(counts, by, [desc("n_rows"), value_col], "_before")
    totals = ranked.groupBy(*by).agg(F.sum("n_rows").alias("_total"))
    return ranked.join(totals, list(by)).selectExpr(
        *by, value_col, "n_rows", "n_rows / _total AS share", "_before + 1 AS place"
    )


def compute_label_distribution(labels: DataFrame) -> DataFrame:
    """Count each non-null ``label`` per dataset and split, with a dataset-level rollup under split ``all``."""
    counts = (
        labels.where("label IS NOT NULL").groupBy("dataset", "split", "label").count()
    )
    exploded = counts.selectExpr(
        "dataset",
        "explode(array_distinct(array(split, 'all'))) AS split",
        "label",
        "count",
    )
    totals = exploded.groupBy("dataset", "split", "label").agg(
        F.sum("count").alias("n_rows")
    )
    return rank_counts(totals, ["dataset", "split"], "label")


def prediction_counts(
    results: DataFrame, row_id_col: str, task: Task = QA
) -> DataFrame:
    """Count distinct ``row_id_col`` values per file and normalized prediction; invalid answers keep separate rows."""
    normalized = results.withColumn("prediction", task.normalize("prediction"))
    return count_distinct(
        normalized, [*RESULT_FILE_KEYS, "prediction"], row_id_col, n_rows="true"
    )


def compute_mix_sizes(mixed: DataFrame) -> DataFrame:
    """Count each folder's training rows before and after mixing, using its most frequent task as the base."""
    counts = (
        mixed.where("split = 'train'")
        .groupBy("folder", null_to_empty(normalize_task_tag()).alias("task"))
        .count()
    )
    sizes = counts.groupBy("folder").agg(
        expr("min_by(task, struct(-count, task)) AS base_task"),
        F.max("count").alias("n_before"),
        F.sum("count").alias("n_after"),
    )
    return sizes.selectExpr("*", "(n_after - n_before) / n_after AS added_share")


def find_frequent_invalid_answers(
    predictions: DataFrame, min_share: float = 0.02, task: Task = QA
) -> DataFrame:
    """Return the invalid answers that account for at least ``min_share`` of each run's invalid answers.

    A frequent-items sketch per run keeps the long tail out of the shuffle. It is sized to bound the
    count error at one eighth of ``min_share``: every answer above that share is reported, and none
    below half of it.
    """
    cutoff = 0.75 * min_share
    max_items_tracked = int(32 / min_share)
    answers = predictions.select(
        "run", normalize_answer("prediction", task).alias("answer")
    )
    sketches = (
        answers.where(~col("answer").isin("", *task.answers))
        .groupBy("run")
        .agg(
            expr(
                f"approx_top_k(answer, {int(2 / min_share)}, {max_items_tracked}) AS top"
            ),
            count("*").alias("n_strays"),
        )
    )
    top_answers = sketches.selectExpr(
        "run", "inline(top) AS (answer, approx_count)", "n_strays"
    )
    return top_answers.where(f"approx_count >= double({cutoff}) * n_strays")


def estimate_coverage(predictions: DataFrame, gold: DataFrame) -> DataFrame:
    """Estimate the number of distinct examples each run answered, relative to the size of the gold set."""
    sketches = predictions.groupBy("run").agg(
        count("*").alias("n_rows"),
        theta_sketch_estimate(
            theta_sketch_agg("example_id", _DISTINCT_SKETCH_BITS)
        ).alias("approx_examples"),
    )
    counts = sketches.select(
        "run", "n_rows", row_count(gold).alias("n_gold"), "approx_examples"
    )
    return counts.withColumn("approx_coverage", try_divide("approx_examples", "n_gold"))
