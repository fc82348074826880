"""Re-Pair compression: encode a sequence of ids as a grammar in which each rule replaces a frequent symbol pair."""

from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import (
    lengths_to_offsets,
    sort_and_group_keys,
    concat_ranges,
    run_offsets,
)

# Each rule stores two symbols and a length, so pairs with fewer occurrences are not worth replacing.
MIN_PAIR_COUNT = 5
_GOLDEN_RATIO = 0x9E3779B9
_NONE = -1


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbols below ``len(alphabet)`` are terminals (ids); the rest map to rows of ``rules``."""

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, using rule lengths to skip rules outside that range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.rule_lengths])
        lefts, rights = np.concatenate(
            [np.zeros((n_terminals, 2), np.int64), self.rules.reshape(-1, 2)]
        ).T.copy()
        symbols = self.sequence.astype(np.int64)
        offsets = lengths_to_offsets(lengths[symbols])[:-1] - start
        decoded = np.empty(stop - start, np.int64)
        while len(symbols):
            in_range = (offsets < len(decoded)) & (offsets + lengths[symbols] > 0)
            leaves = np.flatnonzero(in_range & (symbols < n_terminals))
            decoded[offsets[leaves]] = symbols[leaves]
            nonterminals = np.flatnonzero(in_range & (symbols >= n_terminals))
            left = lefts[symbols[nonterminals]]
            right = rights[symbols[nonterminals]]
            offsets = offsets[nonterminals]
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + lengths[left]])
        return self.alphabet[decoded]


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs with new symbols until no frequent pair remains.

    Each pass replaces many pairs: every occurrence whose pair is more frequent than the two overlapping it.
    Later passes recount only new or still-frequent positions, and rescan the full sequence when none remain.
    """
    is_present = np.bincount(ids) > 0
    alphabet, sequence = np.flatnonzero(is_present), (
        np.cumsum(is_present, dtype=np.int32) - 1
    ).take(ids)
    lengths, rules = np.ones(len(alphabet), np.int64), np.empty((0, 2), np.int32)
    positions, last_scan_length = np.empty(0, np.int64), 0
    while len(positions) or len(sequence) != last_scan_length:
        if not len(positions):
            positions, last_scan_length = np.arange(len(sequence) - 1), len(sequence)
        # Prepend the rules so that the first index of a pair that already has a rule is its rule id.
        lefts, rights = (
            np.concatenate([rules[:, side], sequence[side:].take(positions)])
            for side in (0, 1)
        )
        first_indices, ranks = _rank_pairs(
            lefts * np.int64(len(lengths)) + rights, len(rules)
        )
        frequent = np.flatnonzero(ranks != _NONE)
        positions, ranks = positions.take(frequent), ranks.take(frequent)

        selected = _drop_overlaps(positions, ranks)
        selected_counts = np.bincount(
            ranks.take(selected), minlength=len(first_indices)
        )
        rule_ids = np.where(first_indices < len(rules), first_indices, _NONE)
        new_pairs = np.flatnonzero(
            (rule_ids == _NONE) & (selected_counts > MIN_PAIR_COUNT // 2)
        )
        rule_ids[new_pairs] = len(rules) + np.arange(len(new_pairs))
        new_rules = np.column_stack(
            [lefts[first_indices[new_pairs]], rights[first_indices[new_pairs]]]
        )
        rules, lengths = np.vstack([rules, new_rules]), np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1)]
        )

        applied_rules = rule_ids.take(ranks.take(selected))
        replaced = positions.take(selected[applied_rules != _NONE])
        sequence[replaced] = applied_rules[applied_rules != _NONE] + len(alphabet)
        sequence, positions = _compact_sequence(sequence, replaced, positions)
    return Grammar(alphabet, rules, lengths[len(alphabet) :], sequence)


def _rank_pairs(pairs: np.ndarray, n_rules: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank pairs that are frequent or already have a rule, in ascending order of frequency.

    Returns each ranked pair's first index in ``pairs``, and the rank (or ``_NONE``) at each position after the rules.
    """
    order, offsets = sort_and_group_keys(pairs)
    first_indices = order.take(offsets[:-1])
    sizes = np.diff(offsets)
    selected = np.flatnonzero(
        (sizes >= MIN_PAIR_COUNT) | (first_indices < n_rules) & (sizes > 1)
    )
    counts = sizes[selected] - (first_indices[selected] < n_rules)
    # Break ties by hash so that a long repeated passage shrinks by a constant fraction in each pass.
    selected = selected[
        np.argsort(counts << 32 | first_indices[selected] * _GOLDEN_RATIO & 0xFFFFFFFF)
    ]
    ranks = np.full(len(pairs), _NONE, np.int32)
    sizes = sizes[selected]
    ranks[order.take(concat_ranges(offsets[selected], sizes))] = np.repeat(
        np.arange(len(selected), dtype=np.int32), sizes
    )
    return first_indices[selected], ranks[n_rules:]


def _drop_overlaps(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return indices of occurrences that no higher-ranked pair overlaps, taking every other one in a symbol run."""
    adjacent = np.diff(positions) == 1
    dropped = np.zeros(len(positions), bool)
    dropped[1:] = adjacent & (ranks[:-1] > ranks[1:])
    dropped[:-1] |= adjacent & (ranks[:-1] < ranks[1:])
    run_indices = np.flatnonzero(adjacent & (ranks[:-1] == ranks[1:])) + 1
    offset_in_run = concat_ranges(
        0, np.diff(run_offsets(run_indices - np.arange(len(run_indices))))
    )
    dropped[run_indices[offset_in_run % 2 == 0]] = True
    return np.flatnonzero(~dropped)


def _compact_sequence(
    sequence: np.ndarray, replaced: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the second symbol of each replaced pair, and return the new sequence and the positions to recount."""
    keep_mask = np.ones(len(sequence), bool)
    recount_mask = np.zeros(len(sequence), bool)
    keep_mask[replaced + 1] = False
    recount_mask[positions] = recount_mask[replaced - 1] = True
    # Boolean indexing copies one contiguous run at a time, so it is faster only when few elements are dropped.
    indexer = (
        keep_mask if 16 * len(replaced) < len(sequence) else np.flatnonzero(keep_mask)
    )
    return sequence[indexer], np.flatnonzero(recount_mask[indexer][:-1])
