"""Build a packing plan from a length histogram: which lengths share a sequence, and how often.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Its cost depends only on the capacity, not on the number of pieces. Lengths are never rounded.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from holdfast.llm.arrays import lengths_to_offsets

Plan = list[tuple[tuple[int, ...], int]]
"""Patterns of lengths, each paired with the number of sequences that use it."""

_SOLVER_STEPS = 150
# Enough to cover every possible triple at a capacity of 2,048.
MAX_TRIPLES = 350_000


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Plan how to pack exactly ``histogram[n]`` pieces of each length n into sequences of ``len(histogram) - 1``.

    Pieces not covered by the fitted patterns are packed by best fit. The plan never uses more sequences than best
    fit alone.
    """
    patterns = exact_fit_patterns(histogram)
    repeats = _round_pattern_counts(
        patterns, fit_pattern_counts(patterns, histogram), histogram
    )
    used = np.flatnonzero(repeats)
    plan = [
        (tuple(filter(None, pattern)), n)
        for pattern, n in zip(patterns.T[used].tolist(), repeats[used].tolist())
    ]
    residual = histogram - _demand(patterns, repeats, len(histogram)).astype(np.int64)
    return min(
        plan + best_fit(residual),
        best_fit(histogram),
        key=lambda candidate: sum(n for _, n in candidate),
    )


def exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return the patterns of up to three observed lengths that exactly fill a sequence.

    Each column is a pattern, and 0 marks an empty slot. The number of triples grows quadratically with the capacity.
    Above :data:`MAX_TRIPLES`, an evenly spaced sample is taken, which still gives the solver many more patterns
    than there are lengths.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    triple_counts = np.searchsorted(
        lengths, (capacity - lengths) // 2, side="right"
    ) - np.arange(len(lengths))
    offsets = lengths_to_offsets(triple_counts.clip(0))
    sampled = np.linspace(
        0, offsets[-1], min(offsets[-1], MAX_TRIPLES), endpoint=False
    ).astype(np.int64)
    short_idx = np.searchsorted(offsets, sampled, side="right") - 1
    pair_lengths = np.append(0, lengths[lengths <= capacity // 2])
    middle = np.append(pair_lengths, lengths[short_idx + sampled - offsets[short_idx]])
    short = np.append(np.zeros_like(pair_lengths), lengths[short_idx])
    long = capacity - middle - short
    return np.stack([long, middle, short])[:, histogram[long] > 0].copy()


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern counts by non-negative least squares, so the demand for each length best matches the histogram.

    Each squared error is divided by its length's count. The multiplicative update keeps the counts
    positive and lowers the error at every step (Daube-Witherspoon and Muehllehner, 1986).
    """
    size = len(histogram)
    weights = np.divide(1.0, histogram, out=np.zeros(size), where=histogram > 0)
    supply = (weights * histogram)[patterns].sum(axis=0)
    repeats = np.ones(patterns.shape[1])
    for _ in range(_SOLVER_STEPS):
        repeats *= supply / (weights * _demand(patterns, repeats, size))[patterns].sum(
            axis=0
        )
    return repeats


def _demand(patterns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    demand = sum(np.bincount(lengths, repeats, size) for lengths in patterns)
    demand[0] = 0
    return demand


def _round_pattern_counts(
    patterns: np.ndarray, fitted: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Round the fitted counts to integers without exceeding the available pieces.

    The cumulative sum is rounded rather than each count, so that many small fractions are not all lost.
    """
    order = np.argsort(-fitted, kind="stable")
    rounded = np.diff(np.rint(np.cumsum(fitted[order])), prepend=0).astype(np.int64)
    remaining = histogram.tolist()
    repeats = np.zeros(len(fitted), np.int64)
    for index, count in zip(order[rounded > 0].tolist(), rounded[rounded > 0].tolist()):
        pattern = list(filter(None, patterns[:, index].tolist()))
        repeats[index] = count = min(
            count, *(remaining[length] // pattern.count(length) for length in pattern)
        )
        for length in pattern:
            remaining[length] -= count
    return repeats


def best_fit(histogram: np.ndarray) -> Plan:
    """Run best-fit decreasing bin packing on batches of identical sequences rather than one sequence at a time."""
    capacity = len(histogram) - 1
    batches_by_space: dict[int, Plan] = defaultdict(list)
    free_spaces: list[int] = []

    def add_batch(free_space: int, pattern: tuple[int, ...], count: int) -> None:
        if count:
            if not batches_by_space[free_space]:
                insort(free_spaces, free_space)
            batches_by_space[free_space].append((pattern, count))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(free_spaces, length)
            if index < len(free_spaces):
                free_space = free_spaces[index]
                pattern, count = batches_by_space[free_space].pop()
                if not batches_by_space[free_space]:
                    del free_spaces[index]
            else:
                free_space, pattern, count = (
                    capacity,
                    (),
                    max(1, remaining // (capacity // length)),
                )
            per_sequence = min(remaining, free_space // length)
            n_filled = min(count, remaining // per_sequence)
            add_batch(
                free_space - per_sequence * length,
                pattern + (length,) * per_sequence,
                n_filled,
            )
            add_batch(free_space, pattern, count - n_filled)
            remaining -= per_sequence * n_filled
    return [
        batch for free_space in free_spaces for batch in batches_by_space[free_space]
    ]
