"""Vectorized whitespace tokenization over Arrow batches, which is several times faster than a regex."""

from string import punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


class WordBatch(NamedTuple):
    """A flat array of the words in a batch of texts, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on whitespace into non-empty words. Null text yields no words."""
    trimmed = pc.utf8_trim_whitespace(texts)
    tokens = pc.utf8_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return WordBatch(
        tokens.flatten(),
        pc.list_value_length(tokens).fill_null(0).to_numpy().astype(np.int64),
    )


def vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` for out-of-vocabulary words."""
    return (
        pc.index_in(words, vocabulary.cast(words.type))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each text's words, followed by the total word count."""
    return np.concatenate([[0], np.cumsum(counts)])


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``."""

    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(split_words(texts).counts)

    return count_words(text)


def hashed_words(text: Column | str, num_buckets: int) -> Column:
    """Hash words to distinct feature indices after lowercasing them and stripping surrounding punctuation.

    Feature 0 is always included to serve as the intercept of a linear model.
    """

    @arrow_udf("array<int>")
    def hash_words(texts: pa.Array) -> pa.Array:
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        normalized = pc.utf8_trim(
            pc.utf8_lower(encoded.dictionary), punctuation
        ).to_numpy(zero_copy_only=False)
        hashes = (
            pd.util.hash_array(normalized, categorize=False) % num_buckets
        ).astype(np.int64)
        row_offsets = np.arange(len(texts) + 1) * num_buckets
        keys = np.sort(
            np.append(
                row_offsets[:-1],
                np.repeat(row_offsets[:-1], counts)
                + hashes[encoded.indices.to_numpy()],
            )
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return pa.ListArray.from_arrays(
            keys.searchsorted(row_offsets).astype(np.int32),
            (keys % num_buckets).astype(np.int32),
        )

    return hash_words(text)
