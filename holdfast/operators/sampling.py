"""Exact-size random samples and splits that do not depend on row order or partitioning.

Rows are ranked by a seeded hash of their key. Instead of sorting the table by that hash, the hash
threshold at each target rank is found with a few histogram passes over the key column alone. Each
row is then assigned by comparing its hash with the thresholds, so the table is never shuffled.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, when, xxhash64

from holdfast.errors import InputError

DEFAULT_SEED = 42
# Default split proportions, in percent.
SPLIT_WEIGHTS = {"train": 65, "test": 25, "val": 10}

# Each pass resolves this many bits of the hash, so it returns at most 4,096 rows per target rank.
_BITS_PER_PASS = 12


def assign_sample_label(
    df: DataFrame,
    shares: Sequence[Fraction],
    labels: Sequence[object],
    salt: str,
    seed: int,
    key: str,
) -> Column:
    """Return the label of the first nested sample that contains each row of ``df``, or null if none does.

    The sample for a share has exactly ``floor(share * n)`` rows, provided that ``key`` is a unique
    integer: the hash of a 64-bit key has no collisions. Samples with different salts are independent.
    """
    if not all(low <= high for low, high in zip([0, *shares], [*shares, 1])):
        raise ValueError("shares must rise from 0 to 1")
    key_hash = xxhash64(lit(f"{salt}:{seed}"), col(key).cast("bigint"))
    thresholds = _find_quantile_thresholds(df.select(key_hash.alias("draw")), shares)
    conditions = [
        lit(False) if threshold is None else key_hash <= threshold
        for threshold in thresholds
    ]
    return coalesce(
        *[when(condition, lit(label)) for condition, label in zip(conditions, labels)]
    )


def split_by_ratio(
    df: DataFrame,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    key: str = "example_id",
    name: str = "split",
) -> DataFrame:
    """Assign every row to one split. Split boundaries are at the cumulative weights, rounded down."""
    exact_weights = [Fraction(str(weight)) for weight in weights.values()]
    if sum(exact_weights) <= 0 or min(exact_weights) < 0:
        raise ValueError("weights must not be negative or all zero")
    shares = [total / sum(exact_weights) for total in accumulate(exact_weights)]
    return df.withColumn(
        name, assign_sample_label(df, shares, list(weights), "split", seed, key)
    )


def assign_nested_samples(
    df: DataFrame,
    percents: Sequence[float],
    seed: int = DEFAULT_SEED,
    key: str = "example_id",
) -> DataFrame:
    """Add ``min_percent``: the smallest of ``percents`` whose sample contains the row, or null if none does."""
    percents = sorted(percents)
    shares = [Fraction(str(percent)) / 100 for percent in percents]
    return df.withColumn(
        "min_percent", assign_sample_label(df, shares, percents, "replay", seed, key)
    )


def sample_exact(
    df: DataFrame, percent: float, seed: int = DEFAULT_SEED, key: str = "example_id"
) -> DataFrame:
    """Sample exactly ``floor(percent * n / 100)`` rows uniformly without replacement."""
    return (
        assign_nested_samples(df, [percent], seed, key)
        .where("min_percent IS NOT NULL")
        .drop("min_percent")
    )


def _find_quantile_thresholds(
    hashes: DataFrame, shares: Sequence[Fraction]
) -> list[int | None]:
    """Return the ``floor(share * n)``-th smallest hash for each share, or None where that rank is 0."""
    shift = 64 - _BITS_PER_PASS
    bins = _collect_histogram(hashes, shift)
    total = sum(size for _, size in bins)
    ranks = [int(share * total) for share in shares]
    bin_by_rank = {rank: _find_bin_for_rank(bins, rank) for rank in ranks if rank}
    while bin_by_rank and shift:
        candidates = hashes.where(
            shiftright("draw", shift).isin(
                [prefix for prefix, _, _ in bin_by_rank.values()]
            )
        )
        has_large_bin = any(
            size > 1 << _BITS_PER_PASS for _, size, _ in bin_by_rank.values()
        )
        bits = min(shift, _BITS_PER_PASS) if has_large_bin else shift
        shift -= bits
        bins = _collect_histogram(candidates, shift)
        bin_by_rank = {
            rank: _find_bin_for_rank(
                [entry for entry in bins if entry[0] >> bits == prefix], rank_in_bin
            )
            for rank, (prefix, _, rank_in_bin) in bin_by_rank.items()
        }
    if any(rank_in_bin < size for _, size, rank_in_bin in bin_by_rank.values()):
        raise InputError("a sample of exact size needs a key that no two rows share")
    return [bin_by_rank[rank][0] if rank else None for rank in ranks]


def _collect_histogram(hashes: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(
        map(tuple, hashes.groupBy(shiftright("draw", shift)).count().collect())
    )


def _find_bin_for_rank(bins: list[tuple[int, int]], rank: int) -> tuple[int, int, int]:
    """Return the prefix and size of the bin containing ``rank``, and the rank within that bin."""
    cumulative_counts = list(accumulate(size for _, size in bins))
    index = bisect_left(cumulative_counts, rank)
    prefix, size = bins[index]
    return prefix, size, rank - cumulative_counts[index] + size
