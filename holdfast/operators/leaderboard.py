"""Leaderboard of runs ranked by accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from holdfast.operators.logs import get_final_snapshots
from holdfast.operators.ordering import sum_before
from holdfast.sources.storage import materialize


def build_leaderboard(
    scores: DataFrame, gold: DataFrame, logs: DataFrame, train_runs: DataFrame
) -> DataFrame:
    """Rank runs by accuracy and add the majority-label baseline, step counts and final losses."""
    scores = materialize(
        scores.selectExpr("run", "n_gold", "n_gold - n_correct AS n_wrong", "accuracy")
    )
    rank_offsets = sum_before(
        scores.groupBy("n_wrong").count(), [], ["n_wrong"], col("count"), "n_better"
    )
    label_counts = gold.where("label IS NOT NULL").groupBy(lower("label")).count()
    majority_count = label_counts.selectExpr("coalesce(max(count), 0)").scalar()
    return (
        scores.join(rank_offsets, "n_wrong")
        .join(train_runs.select("run", "global_steps"), "run", "left")
        .join(get_final_snapshots(logs), "run", "left")
        .withColumn("n_majority", majority_count)
        .selectExpr(
            "run",
            "n_better + 1 AS place",
            "accuracy",
            "n_majority / n_gold AS majority_accuracy",
            "global_steps",
            "loss AS final_loss",
            "eval_loss AS final_eval_loss",
        )
    )
