"""Answer agreement metrics, between reruns of one run and between different runs."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    expr,
    lit,
    try_divide,
)

from holdfast.functions.answers import normalize_answer
from holdfast.operators.skew import join_skewed
from holdfast.sources.storage import materialize
from holdfast.tasks import QA, Task

# Block dimensions for multiplying the run-by-example answer matrix by its transpose.
RUNS_PER_BLOCK = 256
EXAMPLES_PER_BLOCK = 4096


def rerun_drift(predictions: DataFrame, task: Task = QA) -> DataFrame:
    """Compare the answers in each batch of a run with the previous batch. A run's first batch produces no row."""
    batch_counts = predictions.groupBy("run", "batch").count()
    adjacent_batches = batch_counts.selectExpr(
        "*",
        "lag(batch) OVER (PARTITION BY run ORDER BY batch) AS previous_batch",
        "lead(batch) OVER (PARTITION BY run ORDER BY batch) AS next_batch",
    )
    reruns = materialize(
        adjacent_batches.where("previous_batch IS NOT NULL OR next_batch IS NOT NULL")
    )

    # Each answer is the new value in its own batch's comparison and the old value in the next batch's.
    keyed = predictions.where("example_id IS NOT NULL")
    answers = join_skewed(keyed, reruns, ["run", "batch"], "count", ["prediction_id"])
    stacked = answers.withColumn(
        "answer", normalize_answer("prediction", task)
    ).selectExpr(
        "run",
        "example_id",
        "prediction_id",
        "answer",
        "stack(2, if(previous_batch IS NULL, NULL, batch), true, next_batch, false) AS (compared, is_new)",
    )
    answer_pairs = (
        stacked.where("compared IS NOT NULL")
        .groupBy("run", col("compared").alias("batch"), "example_id")
        .agg(
            expr("max_by(answer, prediction_id) FILTER (WHERE is_new) AS new"),
            expr("max_by(answer, prediction_id) FILTER (WHERE NOT is_new) AS old"),
        )
    )
    counts = answer_pairs.groupBy("run", "batch").agg(
        expr("count(old, new) AS n_shared"),
        expr("count_if(old <> new) AS n_changed"),
        expr("count_if(old IS NULL) AS n_added"),
        expr("count_if(new IS NULL) AS n_dropped"),
    )
    batch_pairs = reruns.where("previous_batch IS NOT NULL").select(
        "run", "batch", "previous_batch"
    )
    compared = batch_pairs.join(counts, ["run", "batch"], "left")
    return compared.fillna(0).withColumn(
        "changed_share", try_divide("n_changed", "n_shared")
    )


def run_agreement(
    graded: DataFrame,
    task: Task = QA,
    runs_per_block: int = RUNS_PER_BLOCK,
    examples_per_block: int = EXAMPLES_PER_BLOCK,
) -> DataFrame:
    """Compute pairwise agreement between runs on the gold examples that both answered with a valid class.

    All counts come from multiplying the run-by-example answer matrix by its transpose. The product
    is computed in blocks of bounded size and summed, which avoids generating a row for every pair
    of answers.
    """
    choice = (
        array_position(lit(task.answers), col("answer")).cast("tinyint").alias("choice")
    )
    valid = materialize(
        graded.where("in_gold").select("run", "example_id", choice).where("choice > 0")
    )
    n_runs, n_examples = valid.agg(
        approx_count_distinct("run"), approx_count_distinct("example_id")
    ).first()
    n_bands = max(1, ceil(n_runs / runs_per_block))
    n_shards = max(
        graded.sparkSession.sparkContext.defaultParallelism,
        ceil(n_examples / examples_per_block),
    )

    block_rows = valid.selectExpr(
        "*",
        f"pmod(hash(run), {n_bands}) AS band",
        f"explode(sequence(0, {n_bands - 1})) AS other_band",
    ).selectExpr(
        *valid.columns,
        "band",
        "least(band, other_band) AS low_band",
        "greatest(band, other_band) AS high_band",
        f"int(pmod(xxhash64(example_id), {n_shards})) AS shard",
    )
    n_choices = len(task.answers)

    def multiply(block: pd.DataFrame) -> pd.DataFrame:
        return _multiply_block(block, n_choices)

    counters = [
        "n_shared",
        "n_agree",
        *(f"{side}{choice}" for side in "ab" for choice in range(n_choices)),
    ]
    schema = "run_a string, run_b string, " + ", ".join(
        f"{name} bigint" for name in counters
    )
    partial = block_rows.groupBy("shard", "low_band", "high_band").applyInPandas(
        multiply, schema
    )
    totals = partial.groupBy("run_a", "run_b").agg(
        *[expr(f"sum({name}) AS {name}") for name in counters]
    )
    chance_sql = " + ".join(
        f"(a{choice} / n_shared) * (b{choice} / n_shared)"
        for choice in range(n_choices)
    )
    return totals.selectExpr(
        "least(run_a, run_b) AS run_a",
        "greatest(run_a, run_b) AS run_b",
        "n_shared",
        "n_agree",
        "n_agree / n_shared AS agreement",
        f"{chance_sql} AS chance_agreement",
    )


def _multiply_block(block: pd.DataFrame, n_choices: int) -> pd.DataFrame:
    """Compute agreement counts between two bands (hash buckets) of runs, over one shard of examples."""
    run_idx, runs = pd.factorize(block["run"], sort=True)
    example_idx, examples = pd.factorize(block["example_id"])
    one_hot = np.zeros((n_choices, len(runs), len(examples)), np.float32)
    one_hot[block["choice"] - 1, run_idx, example_idx] = 1
    bands = np.empty(len(runs), int)
    bands[run_idx] = block["band"]

    low = block["low_band"].iat[0]
    high = block["high_band"].iat[0]
    left = one_hot[:, bands == low]
    right = one_hot[:, bands == high].transpose(0, 2, 1)
    by_left_choice = left @ right.sum(0)
    by_right_choice = left.sum(0) @ right
    n_shared = by_left_choice.sum(0)
    a, b = np.nonzero(np.triu(n_shared, 1) if low == high else n_shared)
    counts = {"n_shared": n_shared, "n_agree": (left @ right).sum(0)}
    counts |= {f"a{choice}": matrix for choice, matrix in enumerate(by_left_choice)}
    counts |= {f"b{choice}": matrix for choice, matrix in enumerate(by_right_choice)}
    run_pairs = {"run_a": runs[bands == low][a], "run_b": runs[bands == high][b]}
    return pd.DataFrame(
        run_pairs
        | {name: matrix[a, b].astype(np.int64) for name, matrix in counts.items()}
    )
