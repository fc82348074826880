"""Example-level comparisons between runs and their ancestors.

Each run's correct examples are stored as a bitmap of 64-bit words. Runs are joined on ``(run, word)``
and intersected with a bitwise AND, so a parent with many child runs does not become a hot key.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    count,
    desc,
    expr,
    lit,
    xxhash64,
)

from holdfast.functions.numbers import row_count
from holdfast.operators.bitmaps import build_bitmaps
from holdfast.operators.lineage import get_ancestors, extract_family, with_parent
from holdfast.operators.sampling import DEFAULT_SEED
from holdfast.sources.storage import materialize


def build_correctness_bitmaps(graded: DataFrame) -> DataFrame:
    """Return ``(run, word, bits)`` rows, where bit ``i`` is set if example ``64 * word + i`` is correct.

    Every run has at least one row. The result is materialized because each comparison reads it several times.
    """
    return materialize(
        build_bitmaps(graded, ["run"], "if(correct, example_id, 0)", bits="correct")
    )


def count_transitions(
    bitmaps: DataFrame, gold: DataFrame, families: DataFrame
) -> DataFrame:
    """Count the kept, forgotten, gained and never-correct gold examples for each run with a scored parent.

    ``change_z`` is McNemar's statistic: an absolute value above about 2 indicates a significant change.
    """
    counts = _compare_runs(
        with_parent(bitmaps, families), bitmaps, gold, parent_run="parent_correct"
    ).selectExpr(
        "run",
        "parent_run",
        "n_shared AS n_kept",
        "parent_correct - n_shared AS n_forgotten",
        "n_correct - n_shared AS n_gained",
        "n_gold - parent_correct - n_correct + n_shared AS n_never",
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_forgotten, n_kept + n_forgotten) AS forgetting_rate",
        "try_divide(n_gained - n_forgotten, sqrt(n_gained + n_forgotten)) AS change_z",
    )


def ancestor_retention(
    bitmaps: DataFrame, gold: DataFrame, families: DataFrame
) -> DataFrame:
    """Compute each run's retention relative to every scored ancestor, at any depth."""
    ancestors = materialize(get_ancestors(bitmaps.select("run").distinct(), families))
    return _compare_runs(
        bitmaps.join(ancestors, "run"), bitmaps, gold, ancestor="ancestor_correct"
    ).selectExpr(
        "run",
        "ancestor",
        "depth",
        "n_correct",
        "ancestor_correct",
        "n_shared AS n_kept",
        "try_divide(n_correct, ancestor_correct) AS retention",
    )


def replay_benefit(
    bitmaps: DataFrame, gold: DataFrame, families: DataFrame
) -> DataFrame:
    """Measure how much each ``family-change`` variant recovers of what its baseline (``plain_run``) forgot.

    ``n_rescued`` counts examples that the parent and variant answer correctly but the baseline does not.
    ``recovered_share`` is the variant's net gain divided by the baseline's net loss, or null without a loss.
    """
    variants = with_parent(bitmaps.where("contains(run, '-')"), families).withColumn(
        "plain_run", extract_family("run")
    )
    compared = _compare_runs(
        variants,
        bitmaps,
        gold,
        shared="bits & parent_run_bits & ~plain_run_bits",
        plain_run="plain_correct",
        parent_run="parent_correct",
    )
    return compared.selectExpr(
        "run",
        "plain_run",
        "parent_run",
        "n_correct",
        "plain_correct",
        "parent_correct",
        "n_shared AS n_rescued",
        "try_divide(n_correct - plain_correct, greatest(parent_correct - plain_correct, 0)) AS recovered_share",
    )


def find_most_forgotten(
    bitmaps: DataFrame, families: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` examples most often answered correctly by a parent but not by its child run.

    ``n_known`` counts the runs whose parent is correct, and ``n_forgotten`` how many of those runs are not.
    """
    parents = materialize(with_parent(bitmaps.select("run").distinct(), families))
    parent_bitmaps = bitmaps.selectExpr(
        "run AS parent_run", "word", "bits AS known"
    ).join(parents, "parent_run")
    words = parent_bitmaps.join(
        bitmaps.hint("shuffle_hash"), ["run", "word"], "left"
    ).selectExpr(
        "word",
        "known",
        "known & ~coalesce(bits, 0) AS lost",
        "explode(sequence(0, 63)) AS bit",
    )
    counts = (
        words.where("getbit(known, bit) = 1")
        .groupBy(expr("shiftleft(word, 6) + bit AS example_id"))
        .agg(count("*").alias("n_known"), expr("sum(getbit(lost, bit)) AS n_forgotten"))
    )
    top_examples = (
        counts.where("n_forgotten > 0")
        .orderBy(desc("n_forgotten"), "n_known", "example_id")
        .limit(top_n)
    )
    rank = expr(
        "bigint(row_number() OVER (ORDER BY n_forgotten DESC, n_known, example_id))"
    )
    return top_examples.withColumn("place", rank)


def compute_retention_interval(
    transitions: DataFrame,
    confidence: float = 0.95,
    resamples: int = 4000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a paired bootstrap confidence interval for the retention of each run in :func:`count_transitions`.

    Retention depends on a resample only through its four transition counts, which follow a
    multinomial distribution. Sampling the counts directly is equivalent to resampling the examples,
    at a cost that is independent of the test set size.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_interval(counts: list[int], run_seed: int) -> np.ndarray:
        rng = np.random.default_rng(run_seed % 2**64)
        kept, forgotten, gained, _ = rng.multinomial(
            sum(counts), np.divide(counts, sum(counts)), resamples
        ).T
        valid_mask = kept + forgotten > 0
        return np.quantile(
            (kept + gained)[valid_mask] / (kept + forgotten)[valid_mask], quantiles
        )

    @arrow_udf("array<double>")
    def bootstrap_udf(counts: pa.Array, seeds: pa.Array) -> pa.Array:
        return pa.array(
            list(map(bootstrap_interval, counts.to_pylist(), seeds.to_pylist())),
            pa.list_(pa.float64()),
        )

    bounds = bootstrap_udf(
        array("n_kept", "n_forgotten", "n_gained", "n_never"),
        xxhash64(lit(seed), "run"),
    )
    return (
        transitions.where("n_kept + n_forgotten > 0")
        .withColumn("bounds", bounds)
        .selectExpr(
            "run",
            "parent_run",
            "(n_kept + n_gained) / (n_kept + n_forgotten) AS retention",
            "bounds[0] AS low",
            "bounds[1] AS high",
        )
    )


def _compare_runs(
    df: DataFrame,
    bitmaps: DataFrame,
    gold: DataFrame,
    shared: str | None = None,
    **count_aliases: str,
) -> DataFrame:
    """Compare each run with the runs referenced in its columns. Return no rows if ``gold`` is empty.

    ``df`` is the output of :func:`build_correctness_bitmaps` plus the reference columns. ``count_aliases``
    maps each reference column to an alias for that run's correct count. ``n_shared`` counts the set bits
    of the ``shared`` expression, which defaults to the intersection of all compared bitmaps.
    Comparisons with unscored runs are dropped.
    """
    keys = [name for name in df.columns if name not in ("word", "bits")]
    shared = shared or " & ".join(
        ["bits", *(f"{run_col}_bits" for run_col in count_aliases)]
    )
    for run_col in count_aliases:
        other_bitmaps = bitmaps.selectExpr(
            f"run AS {run_col}", "word", f"bits AS {run_col}_bits"
        ).hint("shuffle_hash")
        df = df.join(other_bitmaps, [run_col, "word"], "left").fillna(
            {f"{run_col}_bits": 0}
        )
    compared = df.groupBy(*keys).agg(
        expr("sum(bit_count(bits)) AS n_correct"),
        expr(f"sum(bit_count({shared})) AS n_shared"),
    )
    for run_col, alias in count_aliases.items():
        compared = compared.join(
            bitmaps.groupBy("run").agg(F.sum(bit_count("bits"))).toDF(run_col, alias),
            run_col,
        )
    return compared.withColumn("n_gold", row_count(gold)).where("n_gold > 0")
