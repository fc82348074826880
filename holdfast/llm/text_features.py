"""Vectorized document-level feature hashing for batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import splitmix64, unpack_binary_array, sliding_uint64_view
from holdfast.llm.words import TextChunk, iter_text_chunks

HASH_BITS = 20
N_FEATURES = 1 << HASH_BITS
_STEM_BYTES = (5, 7)
_CASE_BITS = np.uint64(0x2020202020202020)
# Threshold indicators saturate while a ratio keeps rising, which lets a score plateau between two thresholds.
_SHARE_STEPS = np.array([0.15, 0.3, 0.5, 0.7])
_WORD_COUNT_STEPS = 2 ** np.arange(1, 7)
# The few text statistics are less prone to overfitting than the many word features, so scale them up to
# reduce the regularization penalty on their weights.
_MEASURE_SCALE = 4
_STEP_BYTES = 1 << 19

# Byte shapes (character classes): whitespace, lowercase or non-ASCII, uppercase, digit, period or comma, other symbol.
_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _SIGN = range(6)
_N_SHAPES = 6
_SHAPES = np.full(256, _SIGN, np.uint8)
_SHAPES[: ord(" ") + 1] = _SPACE
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[128:] = _LOWER
_SHAPES[ord("A") : ord("Z") + 1] = _UPPER
_SHAPES[ord("0") : ord("9") + 1] = _DIGIT
_SHAPES[list(b".,")] = _STOP
_NO_LETTERS = bytes(
    byte for byte in range(256) if _SHAPES[byte] not in (_LOWER, _UPPER)
)

# Text statistics: shape bigram ratios, two repetition ratios, and threshold indicators for these and the word count.
_N_MEASURES = (_N_SHAPES**2 + 2) * (1 + len(_SHARE_STEPS)) + len(_WORD_COUNT_STEPS)
_MEASURE_COLUMNS = (
    splitmix64(np.arange(_N_MEASURES, dtype=np.uint64)) >> 64 - HASH_BITS
).astype(np.int64)


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def hashed_features(texts: pa.Array) -> SparseFeatures:
    """Extract word and stem presence, word count indicators, and byte shape and repetition ratios for each text.

    Word features are binary regardless of text length, so a single informative word is not diluted. A word is a
    run of letters, hashed case-insensitively by its length and its first and last eight bytes. Null text is
    treated as empty.
    """
    data, offsets = unpack_binary_array(texts)
    term_keys = np.empty(0, np.int64)
    trigrams = [np.empty(0, np.int64)]
    n_words, n_adjacent_repeats, n_trigrams = np.zeros((3, len(texts)), np.int64)
    for chunk in iter_text_chunks(data, offsets, _NO_LETTERS, _STEP_BYTES, ahead=2):
        (words, term_rows, term_hashes), rows = _hash_words_and_stems(chunk), np.append(
            chunk.rows, [-1, -1]
        )
        term_keys = _deduplicate_sorted(
            np.append(term_keys, _pack_row_hashes(term_rows, term_hashes, HASH_BITS))
        )
        bigram_idx, trigram_idx = (
            np.flatnonzero(rows[: chunk.n_words] == rows[shift:][: chunk.n_words])
            for shift in (1, 2)
        )
        trigrams.append(
            _deduplicate_sorted(
                _pack_row_hashes(
                    rows[trigram_idx],
                    words[trigram_idx + 2]
                    + words[trigram_idx + 1] * 3
                    + words[trigram_idx] * 5,
                    32,
                )
            )
        )
        n_words += np.bincount(rows[: chunk.n_words], minlength=len(texts))
        n_adjacent_repeats += np.bincount(
            rows[bigram_idx[words[bigram_idx] == words[bigram_idx + 1]]],
            minlength=len(texts),
        )
        n_trigrams += np.bincount(rows[trigram_idx], minlength=len(texts))

    # Repetition ratios: consecutive duplicate words and duplicate trigrams, each relative to the word count.
    trigrams = np.concatenate(trigrams)
    n_distinct = np.diff(
        np.searchsorted(_deduplicate_sorted(trigrams), np.arange(len(texts) + 1) << 32)
    )
    repetition = (
        np.column_stack([n_adjacent_repeats, n_trigrams - n_distinct])
        / np.maximum(n_words, 1)[:, None]
    )
    ratios = np.hstack([_shape_bigram_features(data, offsets), repetition])
    ratio_flags = (ratios[:, :, None] > _SHARE_STEPS).reshape(
        len(texts), ratios.shape[1] * len(_SHARE_STEPS)
    )
    length_flags = n_words[:, None] < _WORD_COUNT_STEPS
    stats = _MEASURE_SCALE * np.hstack(
        [ratios, ratio_flags, length_flags], dtype=np.float32
    )
    stat_rows, stat_columns = np.nonzero(stats)
    return SparseFeatures(
        np.concatenate([term_keys >> HASH_BITS, stat_rows]),
        np.concatenate([term_keys % N_FEATURES, _MEASURE_COLUMNS[stat_columns]]),
        np.concatenate(
            [np.ones(len(term_keys), np.float32), stats[stat_rows, stat_columns]]
        ),
    )


def rarity(blocks: Sequence[SparseFeatures], n_texts: int) -> np.ndarray:
    """Return each column's inverse document frequency, normalized to a maximum of 1. Text statistics always get 1."""
    doc_freq = np.zeros(N_FEATURES, np.int64)
    for block in blocks:
        np.add.at(doc_freq, block.columns, 1)
    doc_freq[_MEASURE_COLUMNS] = 1
    return 1 - np.log(doc_freq.clip(1)) / np.log(n_texts + 1)


def _hash_words_and_stems(
    chunk: TextChunk,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, followed by the row indices and hashes of all terms (words and stems)."""
    starts = chunk.starts
    lengths = (chunk.ends - chunk.starts).astype(np.uint64)
    windows = sliding_uint64_view(chunk.data)
    unused_bits = 64 - 8 * np.minimum(lengths, 8)
    prefixes = windows[starts] | _CASE_BITS
    word_hashes = splitmix64(prefixes << unused_bits)
    long_idx = np.flatnonzero(lengths > 8)
    suffixes = windows[chunk.ends[long_idx] - 8] | _CASE_BITS
    word_hashes[long_idx] = splitmix64(
        word_hashes[long_idx] + lengths[long_idx] + splitmix64(suffixes) * 3
    )
    stem_indices = [np.flatnonzero(lengths > size) for size in _STEM_BYTES]
    stem_hashes = [
        splitmix64((prefixes[idx] << 64 - 8 * size) + 1)
        for idx, size in zip(stem_indices, _STEM_BYTES)
    ]
    term_rows = np.concatenate([chunk.rows, *(chunk.rows[idx] for idx in stem_indices)])
    return word_hashes, term_rows, np.concatenate([word_hashes, *stem_hashes])


def _shape_bigram_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the square root of each shape bigram's relative frequency, per text."""
    lengths = np.diff(offsets)
    n_bigram_types = _N_SHAPES**2
    counts = np.zeros(len(lengths) * n_bigram_types, np.int64)
    for start in range(0, len(data), _STEP_BYTES):
        shapes = np.frombuffer(
            data[start : start + _STEP_BYTES].tobytes().translate(_SHAPES.tobytes()),
            np.uint8,
        )
        previous = np.append(_SHAPES[data[start - 1]], shapes)
        chunk_offsets = (offsets - start).clip(max=len(shapes))
        previous[chunk_offsets[chunk_offsets >= 0]] = _SPACE
        bins = np.repeat(
            np.arange(len(lengths)) * n_bigram_types, np.diff(chunk_offsets.clip(0))
        ) + (previous[:-1] * _N_SHAPES + shapes)
        counts += np.bincount(bins, minlength=len(counts))
    return np.sqrt(counts.reshape(-1, n_bigram_types) / np.maximum(lengths, 1)[:, None])


def _pack_row_hashes(rows: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Pack each row index and the top ``bits`` bits of its hash into a single integer."""
    return rows << bits | (hashes >> 64 - bits).astype(np.int64)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]
