"""Build an enhanced suffix array over a batch of fragments and find the maximal repeats in its LCP interval tree.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Sentinel for a repeat's preceding byte when it differs between occurrences, or an occurrence starts its fragment.
LEFT_DIVERSE = -1


class SuffixArray(NamedTuple):
    """Sorted suffixes, each with its preceding byte and its longest common prefix (LCP) length with the next."""

    fragment: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    left: np.ndarray
    common: np.ndarray

    def only(self, selection: np.ndarray) -> "SuffixArray":
        return SuffixArray(*(column[selection] for column in self))


def sort_suffixes(
    data: np.ndarray,
    bounds: np.ndarray,
    buckets: np.ndarray,
    anchor_offsets: np.ndarray,
    min_length: int,
) -> SuffixArray:
    """Sort the suffixes of at least ``min_length`` bytes. LCP values below ``min_length`` are set to 0.

    Suffixes that start with the same window have the same bucket and distance to the anchor. These form the
    primary sort key, and bytes are compared only to break ties.
    """
    counts = np.diff(bounds) - min_length + 1
    fragment = np.repeat(np.arange(len(counts)), counts)
    offset = concat_ranges(0, counts)
    sort_keys = (np.unique(buckets, return_inverse=True)[1] << 32 | anchor_offsets)[
        fragment
    ] - offset
    order = np.argsort(sort_keys, kind="stable")
    fragment = fragment[order]
    offset = offset[order]
    sort_keys = sort_keys[order]
    lcp = np.zeros(len(order), np.int64)

    run_lengths = np.diff(run_offsets(sort_keys))
    tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
    if len(tied):
        starts = bounds[fragment[tied]] + offset[tied]
        order, lcp[tied] = _sort_by_bytes(
            data, starts, bounds[fragment[tied] + 1] - starts, sort_keys[tied]
        )
        fragment[tied], offset[tied] = fragment[tied[order]], offset[tied[order]]
        lcp[lcp < min_length] = 0
    starts = bounds[fragment] + offset
    left_bytes = np.where(offset > 0, data[starts - 1].astype(np.int64), LEFT_DIVERSE)
    return SuffixArray(fragment, offset, bounds[fragment + 1] - starts, left_bytes, lcp)


def maximal_repeats(
    suffixes: SuffixArray, fragment_counts: np.ndarray
) -> tuple[SuffixArray, np.ndarray, np.ndarray]:
    """Return the suffixes that start each maximal repeat, concatenated, and each repeat's suffix count and length.

    ``fragment_counts`` gives the number of occurrences of each fragment, so a single suffix can also be a repeat.
    """
    # Prune top-level intervals whose suffixes all have the same preceding byte: no child can be left-diverse.
    root_bounds = np.flatnonzero(np.concatenate([[True], suffixes.common == 0]))
    min_left, max_left = (
        ufunc.reduceat(suffixes.left, root_bounds[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    suffixes = suffixes.only(
        np.repeat(
            (min_left == LEFT_DIVERSE) | (min_left < max_left), np.diff(root_bounds)
        )
    )

    start, stop, length = (
        np.array(list(_left_diverse_intervals(suffixes)), np.int64).reshape(-1, 3).T
    )
    cumulative_counts = lengths_to_offsets(fragment_counts[suffixes.fragment])
    is_repeat = cumulative_counts[stop] - cumulative_counts[start] > 1
    sizes = (stop - start)[is_repeat]
    return (
        suffixes.only(concat_ranges(start[is_repeat], sizes)),
        sizes,
        length[is_repeat],
    )


def _left_diverse_intervals(suffixes: SuffixArray) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up and yield the intervals that cannot be extended to the left.

    The stack holds the depth, start index and common preceding byte of each open interval.
    """
    stack = []
    entries = zip(
        suffixes.length.tolist(), suffixes.left.tolist(), suffixes.common.tolist()
    )
    for index, (depth, left_byte, next_lcp) in enumerate(entries):
        start = index
        while depth:
            if stack and stack[-1][0] == depth:
                _, start, interval_left_byte = stack.pop()
                left_byte = (
                    left_byte if left_byte == interval_left_byte else LEFT_DIVERSE
                )
            if depth == next_lcp:
                stack.append((depth, start, left_byte))
                break
            if left_byte == LEFT_DIVERSE:
                yield start, index + 1, depth
            depth = max(next_lcp, stack[-1][0]) if stack else next_lcp


def _sort_by_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, sort_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic order of suffixes within each run of presorted ``sort_keys``, and the LCP array."""
    width = int(lengths.max()) + 1
    padded = sliding_window_view(np.pad(data, (0, width)), width)[starts] * (
        np.arange(width) < lengths[:, None]
    )
    key_bytes, length_bytes = (
        values.astype(">u8")[:, None].view(np.uint8) for values in (sort_keys, lengths)
    )
    order = np.argsort(
        np.hstack([key_bytes, padded, length_bytes]).view(f"S{width + 16}")[:, 0],
        kind="stable",
    )
    padded, lengths = padded[order], lengths[order]
    differs = padded[1:] != padded[:-1]
    differs[np.arange(len(differs)), np.minimum(lengths[1:], lengths[:-1])] = True
    return order, np.append(
        differs.argmax(axis=1) * (sort_keys[1:] == sort_keys[:-1]), 0
    )
