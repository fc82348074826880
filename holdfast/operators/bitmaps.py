"""Bitmaps of integer ids, packed into 64-bit words.

Duplicate rows set the same bit, and nearby ids share a word. These operators therefore need no
deduplication pass, and the words are aggregated map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, expr

from holdfast.operators.ordering import sum_before
from holdfast.sources.storage import materialize


def word_index_sql(key: str) -> str:
    """Return a SQL expression for the index of the word that holds an id."""
    return f"shiftright(bigint({key}), 6)"


def bit_mask_sql(key: str) -> str:
    """Return a SQL expression for a mask with only the id's bit set."""
    return f"shiftleft(1L, int({key} & 63))"


def build_bitmaps(
    df: DataFrame, by: Sequence[str], key: str, **conditions: str
) -> DataFrame:
    """Build a bitmap of the ids that meet each named SQL condition, per group and ``word``."""
    aggs = [
        expr(f"bit_or(if({cond}, {bit_mask_sql(key)}, 0)) AS {name}")
        for name, cond in conditions.items()
    ]
    return df.groupBy(*by, expr(word_index_sql(key)).alias("word")).agg(*aggs)


def count_bits(
    bitmaps: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the set bits per group in the given columns of a :func:`build_bitmaps` result."""
    return bitmaps.groupBy(*by).agg(
        *[expr(f"coalesce(sum(bit_count({name})), 0) AS {name}") for name in columns]
    )


def count_distinct(
    df: DataFrame, by: Sequence[str], key: str, **conditions: str
) -> DataFrame:
    """Return the exact count of distinct non-null ids that meet each named SQL condition, per group."""
    return count_bits(build_bitmaps(df, by, key, **conditions), by, list(conditions))


def rank_distinct(
    df: DataFrame, by: Sequence[str], key: str, rank_column: str = "row_no"
) -> DataFrame:
    """Add the zero-based dense rank of each id within its group. Duplicates are kept and share a rank."""
    bitmaps = sum_before(
        materialize(build_bitmaps(df, by, key, _bits="true")),
        by,
        ["word"],
        bit_count("_bits"),
        "_before",
    )
    index = bitmaps.selectExpr(
        *[f"{column} AS _{column}" for column in by],
        "word AS _word",
        "_bits",
        "_before",
    )
    join_cond = " AND ".join(
        [
            f"{word_index_sql(key)} = _word",
            *[f"{column} <=> _{column}" for column in by],
        ]
    )
    rank = f"_before + bit_count(_bits & ~shiftleft(-1L, int({key} & 63)))"
    return df.join(index.hint("shuffle_hash"), expr(join_cond)).selectExpr(
        *df.columns, f"{rank} AS {rank_column}"
    )
