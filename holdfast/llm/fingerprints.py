"""Fingerprints of texts and their substrings, computed from polynomial prefix hashes.

A text is treated as a polynomial whose coefficients are its code points plus one. Its fingerprint is that
polynomial evaluated at four fixed bases, modulo the prime 2^31 - 1. Prefix sums of the terms give the
fingerprint of any span in constant time, so the longest common extension of two positions can be found by
binary search. Equal spans always match. Unequal spans collide with probability near 2^-124, but the hash
is not cryptographic, so collisions can be constructed deliberately.

Prefix sums are stored at every 32nd position, and those in between are computed on demand from the code
points. Memory use is therefore about six bytes per character at any length, excluding the text itself.

All functions except :func:`compare_documents` are row-level expressions: they need no shuffle and give duplicate
rows the same result. Null text is treated as empty. Positions are zero-based code point offsets.
"""

import codecs
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from holdfast.llm.arrays import (
    apply_sliced,
    lengths_to_offsets,
    struct_array,
    unpack_binary_array,
)
from holdfast.llm.documents import with_next_text

PRIME = (1 << 31) - 1
# Primitive roots modulo PRIME.
BASES = (742_938_285, 950_706_376, 1_226_874_159, 1_343_714_438)
_SLICE_BYTES = 1 << 20
_BLOCK = 32
_BLOCKS_PER_STEP = 1 << 11
# Powers of the bases and their modular inverses, for each offset within a block.
_POWERS, _INVERSES = (
    np.array(
        [
            [pow(base, sign * offset, PRIME) for offset in range(_BLOCK)]
            for base in BASES
        ],
        np.uint64,
    )
    for sign in (1, -1)
)


class PowerTable:
    """Powers of the bases at each block start, cached on demand within a task, and their modular inverses."""

    def __init__(self):
        self._table = np.ones((len(BASES), 1), np.uint32)

    def first(self, count: int) -> np.ndarray:
        while self._table.shape[1] < count:
            next_powers = self._table * self._at_block(self._table.shape[1]) % PRIME
            self._table = np.hstack([self._table, next_powers.astype(np.uint32)])
        return self._table[:, :count]

    def inverse(self, exponents: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(exponents, _BLOCK)
        max_block = int(blocks.max(initial=0))
        return (
            self.first(max_block + 1)[:, max_block - blocks]
            * self._at_block(-max_block)
            % PRIME
            * _INVERSES[:, offsets]
            % PRIME
        )

    @staticmethod
    def _at_block(block: int) -> np.ndarray:
        return np.array(
            [[pow(base, block * _BLOCK, PRIME)] for base in BASES], np.uint64
        )


class PrefixHashes:
    """Prefix hashes for a batch of texts. Each method takes one position or length per text."""

    def __init__(self, texts: pa.Array, powers: PowerTable):
        self.lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        self._powers = powers
        self._blocks = _coefficients(texts, self.lengths.sum())
        self._weights = powers.first(len(self._blocks))
        self._sums = np.zeros((len(BASES), len(self._blocks) + 1), np.uint64)
        for start in range(0, len(self._blocks), _BLOCKS_PER_STEP):
            chunk = slice(start, start + _BLOCKS_PER_STEP)
            self._sums[:, 1:][:, chunk] = _block_terms(
                self._blocks[chunk], self._weights[:, chunk]
            )
        np.cumsum(self._sums, axis=1, out=self._sums)

    def span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of a span of each text, one row per base."""
        offsets = self._starts + start
        unnormalized = (
            self._prefix(offsets + length) + PRIME - self._prefix(offsets)
        ) % PRIME
        return unnormalized * self._powers.inverse(offsets) % PRIME

    def holds(self, start: np.ndarray, length: np.ndarray | int = 0) -> np.ndarray:
        return (start >= 0) & (length >= 0) & (length <= self.lengths - start)

    def extension(
        self,
        start: np.ndarray | int,
        other: "PrefixHashes",
        other_start: np.ndarray | int,
    ) -> np.ndarray:
        """Return the common prefix length of each text from ``start`` and its counterpart from ``other_start``."""
        limit = np.minimum(self.lengths - start, other.lengths - other_start)
        return _longest_match_length(
            limit, lambda n: self.span(start, n) == other.span(other_start, n)
        )

    def common_suffix(self, other: "PrefixHashes", limit: np.ndarray) -> np.ndarray:
        return _longest_match_length(
            limit,
            lambda n: self.span(self.lengths - n, n)
            == other.span(other.lengths - n, n),
        )

    def _prefix(self, ends: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(ends, _BLOCK)
        partial_blocks = self._blocks[blocks] * (np.arange(_BLOCK) < offsets[:, None])
        return self._sums[:, blocks] + _block_terms(
            partial_blocks, self._weights[:, blocks]
        )


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of the whole text as 32 hex digits."""
    powers = PowerTable()

    def compute(texts: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts, powers)
        return _to_hex(hashes.span(0, hashes.lengths))

    return apply_sliced(compute, "string", _SLICE_BYTES, text)


def span_fingerprint(
    text: Column | str, start: Column | str, length: Column | str
) -> Column:
    """Return the fingerprint of a span as a standalone text, or null if the span is out of bounds.

    Compare two span fingerprints to test the spans for equality, within a document or across documents.
    """
    powers = PowerTable()

    def compute(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts, powers)
        starts = _numbers(starts)
        lengths = _numbers(lengths)
        valid = hashes.holds(starts, lengths)
        return _to_hex(hashes.span(starts * valid, lengths * valid), ~valid)

    return apply_sliced(compute, "string", _SLICE_BYTES, text, start, length)


def longest_common_extension(
    text: Column | str,
    start: Column | str,
    other: Column | str,
    other_start: Column | str,
) -> Column:
    """Return the match length in code points from the given positions, or null if either is out of bounds."""
    powers = PowerTable()

    def compute(
        texts: pa.Array, starts: pa.Array, other_texts: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        left = PrefixHashes(texts, powers)
        right = PrefixHashes(other_texts, powers)
        starts = _numbers(starts)
        other_starts = _numbers(other_starts)
        valid = left.holds(starts) & right.holds(other_starts)
        return pa.array(
            left.extension(starts * valid, right, other_starts * valid), mask=~valid
        )

    return apply_sliced(
        compute, "bigint", _SLICE_BYTES, text, start, other, other_start
    )


def compare(text: Column | str, **others: Column | str) -> Column:
    """Return a struct of the text's ``n_chars`` and ``fingerprint``, plus one comparison per keyword argument.

    Each comparison contains the other text's ``fingerprint``, the lengths of the common ``prefix`` and non-overlapping
    common ``suffix``, and ``likeness``: their sum divided by the longer text's length. This similarity is 1 only for
    equal texts, and at least the unchanged fraction if a single span was replaced, inserted or deleted.
    """
    powers, names = PowerTable(), list(others)

    def compare_pair(hashes: PrefixHashes, other: PrefixHashes) -> pa.Array:
        prefix = hashes.extension(0, other, 0)
        suffix = hashes.common_suffix(
            other, np.minimum(hashes.lengths, other.lengths) - prefix
        )
        max_lengths = np.maximum(hashes.lengths, other.lengths)
        similarity = np.divide(
            prefix + suffix,
            max_lengths,
            out=np.ones(len(max_lengths)),
            where=max_lengths > 0,
        )
        other_fingerprint = _to_hex(other.span(0, other.lengths))
        return struct_array(
            fingerprint=other_fingerprint,
            prefix=prefix,
            suffix=suffix,
            likeness=similarity,
        )

    def compute(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts, powers)
        comparisons = {
            name: compare_pair(hashes, PrefixHashes(other, powers))
            for name, other in zip(names, other_texts)
        }
        return struct_array(
            n_chars=hashes.lengths,
            fingerprint=_to_hex(hashes.span(0, hashes.lengths)),
            **comparisons,
        )

    comparison_type = (
        "struct<fingerprint string, prefix bigint, suffix bigint, likeness double>"
    )
    fields = ", ".join(
        [
            "n_chars bigint",
            "fingerprint string",
            *(f"`{name}` {comparison_type}" for name in names),
        ]
    )
    return apply_sliced(
        compute, f"struct<{fields}>", _SLICE_BYTES, text, *others.values()
    )


def compare_documents(docs: DataFrame, **variants: Column) -> DataFrame:
    """Compare each document with the ``next`` document and with its own ``variants``.

    Returns ``doc_id`` and the fields of :func:`compare`. A variant is an expression over ``text`` and ``next``,
    and its value is returned as ``<name>_text``. Documents are ordered by id, wrapping around from last to first.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by id, keeping the maximum text.
    Other columns are ignored. Empty input produces empty output.
    """
    text_cols = {name: f"{name}_text" for name in variants}
    df = with_next_text(docs).withColumns(
        {text_cols[name]: text for name, text in variants.items()}
    )
    return df.withColumn("found", compare("text", next="next", **text_cols)).select(
        "doc_id", "found.*", *text_cols.values()
    )


def _coefficients(texts: pa.Array, count: int) -> np.ndarray:
    """Return the ``count`` code points of all texts, each plus one, as a zero-padded matrix with one block per row."""
    (data, _), offset = unpack_binary_array(texts), 0
    blocks = np.zeros((count // _BLOCK + 1, _BLOCK), np.uint32)
    for chunk in codecs.iterdecode(
        map(bytes, np.array_split(data, 1 + len(data) // _SLICE_BYTES)), "utf-8"
    ):
        blocks.ravel()[offset : offset + len(chunk)] = (
            np.frombuffer(chunk.encode("utf-32-le"), "<u4") + 1
        )
        offset += len(chunk)
    return blocks


def _block_terms(blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each block's contribution to the polynomial. Summing 32 products of 21 by 31 bits cannot overflow."""
    return _POWERS @ blocks.T % PRIME * weights % PRIME


def _longest_match_length(
    limit: np.ndarray, hashes_match: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run a vectorized binary search for each row's longest length, up to ``limit``, at which all hashes match."""
    low, high = np.zeros_like(limit), limit
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = hashes_match(middle).all(axis=0)
        low = np.where(equal, middle, low)
        high = np.where(equal, high, middle - 1)
    return low


def _numbers(array: pa.Array) -> np.ndarray:
    return array.cast(pa.int64()).fill_null(-1).to_numpy()


def _to_hex(hashes: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    return pa.array(
        [row.tobytes().hex() for row in hashes.T.astype(">u4")],
        pa.string(),
        mask=null_mask,
    )
