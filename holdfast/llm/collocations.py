"""Collocation mining: find phrases whose words co-occur much more often than their frequencies would predict."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, struct

from holdfast.llm.phrases import MAX_WORDS, MIN_COUNT, frequent_phrases
from holdfast.operators.ordering import number_sorted_rows
from holdfast.operators.skew import join_skewed
from holdfast.sources.storage import materialize, materialize_steps

TOP = 2000
ABSORB_PERCENT = 100

# Cast counts to 17 digits so that the products stay exact within the maximum decimal precision of 38.
_SCORE = "(1000 * {0} * {1}) div ({2} * {3})".format(
    *(f"CAST({name} AS decimal(17))" for name in "anlr")
)


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    absorb_percent: int = ABSORB_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """Return the ``top`` phrases per language by :func:`score_phrases`, with a 1-based ``rank``.

    Ties are broken by descending frequency, then by UTF-8 byte order. For tokenization, nulls, duplicate rows and
    extra columns, see :func:`~holdfast.llm.phrases.frequent_phrases`. Languages with no phrases are omitted.
    """

    def build_result() -> DataFrame:
        scored = score_phrases(
            frequent_phrases(docs, min_count, max_words), absorb_percent
        )
        return _top_k_per_language(scored, top).select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score"
        )

    return materialize_steps(docs.sparkSession, build_result)


def score_phrases(counts: DataFrame, absorb_percent: int = ABSORB_PERCENT) -> DataFrame:
    """Return ``lang, phrase, a, l, r, n, score`` for the frequent multi-word phrases in ``counts``.

    A phrase occurs ``a`` times in ``n`` words. Split in two, its left and right parts occur ``l`` and ``r`` times.
    The score is the minimum of ``floor(1000 a n / (l r))`` over all split points, using the leftmost on ties. A
    phrase is dropped if a single longer frequent phrase accounts for at least ``absorb_percent`` of its occurrences.
    """
    phrases = counts.where("n_words > 1").selectExpr(
        "lang", "phrase", "n_words", "count AS a"
    )
    splits = _drop_subsumed_phrases(phrases, absorb_percent).withColumn(
        "cut", expr("explode(sequence(1, n_words - 1))")
    )
    stack_args = "'l', substring_index(phrase, ' ', cut), 'r', substring_index(phrase, ' ', cut - n_words), 'n', ''"
    parts = splits.selectExpr(
        "lang", "phrase", "a", "cut", f"stack(3, {stack_args}) AS (role, part)"
    )
    # A more frequent part can appear in more phrases, so its count identifies the skewed join keys.
    part_counts = counts.selectExpr("lang", "phrase AS part", "count")
    joined = join_skewed(
        parts, part_counts, ["lang", "part"], "count", ["phrase", "cut"]
    )
    pivot_exprs = [
        expr(f"max(count) FILTER (WHERE role = '{role}') AS {role}") for role in "lrn"
    ]
    split_counts = (
        joined.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*pivot_exprs)
    )
    min_score_split = F.min(
        struct(expr(_SCORE).alias("score"), "cut", "l", "r", "n")
    ).alias("at")
    scored = split_counts.groupBy("lang", "phrase", "a").agg(min_score_split)
    return scored.select("lang", "phrase", "a", "at.l", "at.r", "at.n", "at.score")


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases for which a single longer phrase accounts for at least ``percent`` of the occurrences.

    A phrase is at least as frequent as any phrase containing it, so only phrases one word longer need checking.
    """
    prefix_and_suffix = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    subphrases = phrases.where("n_words > 2").selectExpr(
        "lang", f"explode(array({prefix_and_suffix})) AS phrase", "a"
    )
    longer_counts = subphrases.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    joined = phrases.join(longer_counts, ["lang", "phrase"], "left")
    return joined.where(
        isnull("longer") | (100 * col("longer") < percent * col("a"))
    ).drop("longer")


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Keep the ``top`` phrases per language. A distributed sort avoids ranking a large language in a single task."""
    ranked = number_sorted_rows(
        materialize(scored), ["lang"], [desc("score"), desc("a"), "phrase"], "rank"
    )
    return ranked.withColumn("rank", col("rank") + 1).where(col("rank") <= top)
