from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.errors import InputError
from holdfast.llm import packing, patterns
from holdfast.llm.queries import BYTE_TOKENIZER
from holdfast.llm.tokenizing import ID, FileTokenizer, tokenizer_path
from holdfast.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    library_tokenizer,
    prose,
    with_conflicting_columns,
)
from tests.support import rows


def count_valid_sequences(packed_pieces, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 10**12), min_size=1, max_size=24))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for pattern, repeats in patterns.plan_sequences(np.array([0, *counts])):
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            assigned_counts[length] += repeats
    assert [assigned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_fitted_patterns_find_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([51, 26, 23] * 600 + [27, 27, 46] * 300, minlength=101)
    assert sum(repeats for _, repeats in patterns.plan_sequences(histogram)) == 900
    assert sum(repeats for _, repeats in patterns.best_fit(histogram)) > 950


def test_pattern_counts_satisfy_least_squares_optimality_conditions():
    histogram = np.array([0, *np.random.default_rng(1).integers(50, 500, 12)])
    exact_patterns = patterns.exact_fit_patterns(histogram)
    matrix = np.array(
        [(exact_patterns == length).sum(axis=0) for length in range(1, 13)]
    )
    pattern_counts = patterns.fit_pattern_counts(exact_patterns, histogram)
    gradient = matrix.T @ (matrix @ pattern_counts / histogram[1:] - 1)
    assert (
        (pattern_counts >= 0).all()
        and gradient.min() > -0.02
        and abs(gradient * pattern_counts).max() < 1
    )


def test_documents_round_trip_through_packed_sequences(spark):
    reference = library_tokenizer(BYTE_TOKENIZER)
    capacity = 64
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                " a" * 127,
                *[prose(n, n % 23) for n in range(200)],
            ]
        )
    )
    tokenizer = FileTokenizer(spark, tokenizer_path(BYTE_TOKENIZER))
    packed_df = packing.pack(
        packing.split_into_pieces(
            documents(spark, texts.items()), tokenizer, 0, capacity
        ),
        capacity,
    )
    packed_pieces = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    restored_ids = defaultdict(list)
    for piece in packed_pieces:
        assert piece.start == len(restored_ids[piece.doc_id]) and (
            piece.piece == 0 or piece.length == capacity
        )
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert restored_ids == {
        doc_id: [*reference_token_ids(reference, text), 0]
        for doc_id, text in texts.items()
    }
    assert (
        count_valid_sequences(packed_pieces, capacity)
        <= 1.02 * sum(piece.length for piece in packed_pieces) / capacity
    )


@pytest.mark.parametrize("capacity", [100, 5001])
def test_packing_duplicates_and_skewed_lengths_is_independent_of_partitioning(
    spark, as_on_a_cluster, capacity
):
    input_rows = [
        *[(7, 33)] * 90,
        (None, 1),
        (8, capacity),
        *[(n, 1 + n * 37 % capacity) for n in range(90)],
    ]
    pieces_df = with_conflicting_columns(
        create_local_df(spark, input_rows, "doc_id bigint, n bigint")
    ).drop("length")
    pieces_df = pieces_df.withColumnRenamed("n", "length")
    packed_df = packing.pack(pieces_df, capacity)
    count_valid_sequences(packed_df.collect(), capacity)
    assert Counter(rows(packed_df, "doc_id", "length")) == Counter(input_rows)
    assert rows(packed_df) == rows(packing.pack(pieces_df.repartition(5), capacity))


@pytest.mark.parametrize("capacity", [4096, 8192, 131_072])
def test_packing_uses_exact_lengths_at_any_capacity(spark, capacity):
    def count_packed_sequences(lengths) -> int:
        pieces_df = create_local_df(
            spark, [(int(length),) for length in lengths], "length bigint"
        )
        return count_valid_sequences(
            packing.pack(pieces_df, capacity).collect(), capacity
        )

    assert count_packed_sequences([capacity // 2 - 1, capacity // 2 + 1] * 500) == 500
    mixed_lengths = (
        np.random.default_rng(1)
        .lognormal(np.log(capacity / 6), 0.9, 20_000)
        .clip(1, capacity)
        .astype(int)
    )
    assert (
        count_packed_sequences(mixed_lengths) <= 1.002 * mixed_lengths.sum() / capacity
    )


def test_exact_fit_patterns_are_exhaustive_or_sampled_above_limit(monkeypatch):
    histogram = np.bincount([1, 2, 3, 5, 7, 8, 10, 13, 15, 20, 22, 30], minlength=31)
    lengths = [0, *np.flatnonzero(histogram)]
    expected = {
        pattern[::-1]
        for pattern in combinations_with_replacement(lengths, 3)
        if sum(pattern) == 30
    }
    assert sorted(map(tuple, patterns.exact_fit_patterns(histogram).T)) == sorted(
        expected
    )
    monkeypatch.setattr(patterns, "MAX_TRIPLES", 10)
    assert (
        {pattern for pattern in expected if 0 in pattern}
        < set(map(tuple, patterns.exact_fit_patterns(histogram).T))
        < expected
    )


def test_extra_columns_are_preserved_and_shuffled_once(spark, capsys):
    extra_columns = ["_metadata", "row", "size", "order", "payload"]
    pieces_df = spark.range(50, numPartitions=3).selectExpr(
        "id + 1 AS length", *[f"-id AS `{name}`" for name in extra_columns]
    )
    packed_df = packing.pack(pieces_df, 64)
    packed_df.explain("formatted")
    assert (
        sum(
            ") Exchange\n" in node and "piece#" in node
            for node in capsys.readouterr().out.split("\n\n")
        )
        == 1
    )
    assert rows(packed_df, *pieces_df.columns) == rows(pieces_df)
    count_valid_sequences(packed_df.collect(), 64)


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert packing.pack(create_local_df(spark, [], "length bigint")).collect() == []
    with pytest.raises(InputError, match="3 piece"):
        packing.pack(
            create_local_df(spark, [(0,), (None,), (2049,), (5,)], "length bigint")
        )
