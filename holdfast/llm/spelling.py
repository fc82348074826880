"""Spelling variant detection: group words at edit distance 1 under a much more frequent spelling.

An insertion or deletion changes a word's letter-count vector by a squared distance of 1, and a substitution
by 2. Words of two adjacent lengths form a block, the Gram matrix of their count vectors gives all squared
distances, and only pairs at a squared distance of at most 2 are compared letter by letter.

Each block is searched by one task, so an oversized block is split by halving its range of edit positions.
Matching words share the prefix and suffix around the edit, which become part of the blocking key. Every pair
belongs to exactly one block, so none is missed, and the cost is linear rather than quadratic in vocabulary size.

Lengths and edits are measured in code points. Empty input produces empty output, and extra columns are ignored.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from holdfast.errors import require_columns
from holdfast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from holdfast.llm.documents import lower_ascii
from holdfast.operators.skew import join_skewed
from holdfast.session import parallelism
from holdfast.sources.storage import materialize, materialize_steps

LATIN_LETTERS = r"A-Za-z\xC0-\xFF"
MIN_LENGTH = 6
MIN_COUNT = 5
FORM_RATIO = 5
MAX_BLOCK = 2048

_ROWS_PER_PRODUCT = 256
_LETTERS_PER_STEP = 1 << 20
_BLOCK_COLUMNS = ["block", "word", "n", "length", "first_place", "end_place"]


def extract_word_occurrences(
    docs: DataFrame, letters: str = LATIN_LETTERS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    ``letters`` is the body of a regex character class. Null text yields no words; rows are not deduplicated.
    """
    tokens = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(1, min_length)},}}+"), 0
    )
    words = require_columns(docs, ["doc_id", "text"], "the documents").select(
        "doc_id", explode(tokens).alias("word")
    )
    return words.withColumn("word", lower_ascii(col("word")))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its occurrence count ``n``."""
    long_words = require_columns(occurrences, ["word"], "the occurrences").where(
        F.length("word") >= min_length
    )
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )


def find_one_edit_pairs(
    word_counts: DataFrame, max_block: int = MAX_BLOCK
) -> DataFrame:
    """Return ``word, n, near, near_n`` for every pair of words at edit distance 1, in both directions.

    Blocks larger than ``max_block`` are split; this does not affect the result.
    """
    return _find_one_edit_pairs(_build_vocabulary(word_counts), max_block)


def group_variants(
    word_counts: DataFrame, form_ratio: float = FORM_RATIO, max_block: int = MAX_BLOCK
) -> DataFrame:
    """Map each word to its canonical spelling, returning ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent of the word's ``n_near`` neighbours at edit distance 1, with ties broken by code
    point order. It is null unless that neighbour is at least ``form_ratio`` times as frequent as the word.
    ``root`` is found by following ``form`` transitively. Rows with a null word or without a positive count are
    dropped, and the counts of duplicate words are summed.
    """
    if form_ratio <= 1:
        raise ValueError("form_ratio must be above 1, or forms could lead in circles")

    def build_groups() -> DataFrame:
        vocabulary = _build_vocabulary(word_counts)
        most_frequent = F.min(
            struct((-col("near_n")).alias("rarity"), "near", "near_n")
        ).alias("best")
        neighbours = (
            _find_one_edit_pairs(vocabulary, max_block)
            .groupBy("word")
            .agg(count("*").alias("n_near"), most_frequent)
        )
        form = when(col("best.near_n") >= form_ratio * col("n"), col("best"))
        form_columns = {
            "form": form.near,
            "n_near": zeroifnull("n_near"),
            "form_n": form.near_n,
        }
        with_forms = materialize(
            vocabulary.join(neighbours, "word", "left")
            .withColumns(form_columns)
            .drop("best")
        )
        with_roots = with_forms.join(
            _resolve_roots(with_forms.where("form IS NOT NULL").select("word", "form")),
            "word",
            "left",
        )
        return with_roots.select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    return materialize_steps(word_counts.sparkSession, build_groups)


def find_candidate_pairs(
    letter_counts: np.ndarray, query_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs matching ``query_rows`` to rows of ``letter_counts`` at a squared distance of 1 or 2.

    Runs inside a task. Distance 0 is excluded because a single edit cannot produce an anagram.
    """
    squared_norms = np.einsum("ij,ij->i", letter_counts, letter_counts)
    for start in range(0, len(query_rows), _ROWS_PER_PRODUCT):
        batch_rows = query_rows[start : start + _ROWS_PER_PRODUCT]
        distances = (
            squared_norms[batch_rows, None]
            + squared_norms
            - 2 * letter_counts[batch_rows] @ letter_counts.T
        )
        left, right = np.nonzero((distances <= 2) & (distances > 0))
        yield batch_rows[left], right


def find_edit_positions(
    letters: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each word pair's first mismatch position, or -1 if one edit there does not make the words equal.

    Runs inside a task. Words are concatenated in ``letters`` and delimited by ``offsets``. Each ``right`` word
    must be the same length as its ``left`` word or one letter longer.
    """
    lengths = np.diff(offsets)
    left_lengths = lengths[left]
    length_diff = lengths[right] - lengths[left]
    first_mismatch = left_lengths.copy()
    last_mismatch = np.full(len(left_lengths), -1)
    for low, high in pairwise(
        run_offsets(lengths_to_offsets(left_lengths)[:-1] // _LETTERS_PER_STEP)
    ):
        pair = np.repeat(np.arange(low, high), left_lengths[low:high])
        position = concat_ranges(0, left_lengths[low:high])
        left_letters = letters[offsets[left[pair]] + position]
        right_idx = offsets[right[pair]] + position
        differs = left_letters != letters[right_idx]
        np.minimum.at(first_mismatch, pair[differs], position[differs])
        differs = left_letters != letters[right_idx + length_diff[pair]]
        np.maximum.at(last_mismatch, pair[differs], position[differs])
    return np.where(last_mismatch + length_diff <= first_mismatch, first_mismatch, -1)


def _build_vocabulary(word_counts: DataFrame) -> DataFrame:
    valid_counts = require_columns(word_counts, ["word", "n"], "the words").where(
        "word IS NOT NULL AND n > 0"
    )
    return materialize(
        valid_counts.groupBy("word").agg(F.sum(col("n").cast("bigint")).alias("n"))
    )


def _find_one_edit_pairs(vocabulary: DataFrame, max_block: int) -> DataFrame:
    blocks = _blocks(vocabulary, max_block).repartition(
        parallelism(vocabulary.sparkSession), "block"
    )
    return blocks.sortWithinPartitions("block").mapInArrow(
        _search, "word string, n bigint, near string, near_n bigint"
    )


def _blocks(vocabulary: DataFrame, max_block: int) -> DataFrame:
    """Assign words to blocks by the shorter word's ``length`` and the edit range ``[first_place, end_place)``.

    Words in a block are identical outside that range. A single-position block cannot be split further, but its
    size is bounded by the square of the alphabet size.
    """
    affixes = "left(word, first_place), right(word, length - end_place)"
    block_key = expr(f"xxhash64(length, first_place, end_place, {affixes})")
    midpoint = "int((first_place + end_place) div 2)"
    split_ranges = f"stack(2, first_place, {midpoint}, {midpoint}, end_place) AS (first_place, end_place)"
    pending = vocabulary.selectExpr(
        "*", "explode(array(length(word) - 1, length(word))) AS length"
    )
    pending = pending.selectExpr("*", "0 AS first_place", "length + 1 AS end_place")
    completed = []
    while True:
        pending = pending.withColumn("block", block_key).select(_BLOCK_COLUMNS)
        block_sizes = (
            pending.where("end_place - first_place > 1")
            .groupBy("block")
            .agg(count("*").alias("size"))
        )
        oversized = materialize(block_sizes.where(col("size") > max_block))
        if oversized.isEmpty():
            return reduce(DataFrame.union, completed, pending)
        flagged = materialize(
            join_skewed(pending, oversized, ["block"], "size", ["word"], "left")
        )
        completed.append(flagged.where("size IS NULL").select(_BLOCK_COLUMNS))
        pending = flagged.where("size IS NOT NULL").selectExpr(
            "word", "n", "length", split_ranges
        )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word pairs at edit distance 1. Small blocks share a matrix product; cross-block pairs are dropped."""
    for batch in rebatch_by_key(batches, "block", _ROWS_PER_PRODUCT):
        block, length, edit_start, edit_end = (
            column.to_numpy() for column in batch.drop_columns(["word", "n"])
        )
        words = batch["word"].to_pylist()
        alphabet, letters = np.unique(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
            return_inverse=True,
        )
        word_lengths = np.fromiter(map(len, words), np.int64)
        letter_counts = np.zeros((len(words), len(alphabet)))
        np.add.at(
            letter_counts, (np.repeat(np.arange(len(words)), word_lengths), letters), 1
        )
        for left, right in find_candidate_pairs(
            letter_counts, np.flatnonzero(word_lengths == length)
        ):
            is_candidate = (block[left] == block[right]) & (
                (left < right) | (word_lengths[left] < word_lengths[right])
            )
            left = left[is_candidate]
            right = right[is_candidate]
            position = find_edit_positions(
                letters, lengths_to_offsets(word_lengths), left, right
            )
            pairs = np.stack([left, right])[
                :, (edit_start[left] <= position) & (position < edit_end[left])
            ]
            columns = [
                batch[name].take(indices.ravel())
                for indices in (pairs, pairs[::-1])
                for name in ("word", "n")
            ]
            yield pa.record_batch(columns, ["word", "n", "near", "near_n"])


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``word`` that has a ``form``, propagating roots down one level at a time.

    There are few levels because counts grow by at least ``form_ratio`` per level. Each join key matches only
    a word's direct variants, regardless of how many words share its root.
    """
    root_children = forms.join(
        forms.select(col("word").alias("form")), "form", "left_anti"
    )
    levels = [materialize(root_children.selectExpr("word", "form AS root"))]
    while not levels[-1].isEmpty():
        levels.append(
            materialize(
                forms.join(levels[-1].toDF("form", "root"), "form").select(
                    "word", "root"
                )
            )
        )
    return reduce(DataFrame.union, levels)
