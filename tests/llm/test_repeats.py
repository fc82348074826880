import random
from collections import defaultdict
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import fragments, repeats
from holdfast.llm.suffix_array import maximal_repeats, sort_suffixes
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, measure_peak_memory
from tests.support import rows


def removed_by_brute_force(
    texts: dict[int, str | None], window: int
) -> dict[int, np.ndarray]:
    seen, removal_masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_masks[doc_id] = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_masks[doc_id][start : start + window] = True
            seen.add(data[start : start + window])
    return removal_masks


def make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    passage = prose(100, 30)
    base_words = prose(101, 80).split()

    def make_near_duplicate(n: int) -> str:
        return " ".join(
            f"edit{n}" if rng.random() < 0.04 else word for word in base_words
        )

    periods = [
        (size, unit)
        for size in (1, 2, 7, 33, 64, 81, 150)
        for unit in ("=" * size + "\n", prose(5, 50)[:size])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{prose(n, 9)} {passage} {prose(-n - 200, 9)}" for n in range(40)],
        *map(make_near_duplicate, range(40)),
        *[prose(102, 50)] * 30,
        *["q" * length for length in (99, 100, 100, 101)],
        *["".join(rng.choices("a\x00", [30, 1], k=400)) for _ in range(5)],
        f"{prose(103, 6000)} {passage} {prose(103, 3000)}",
        *[
            f"{prose(size, 9)}{unit * (900 // size)}{prose(-size, 9)}{unit * (500 // size)}"
            for size, unit in periods
        ],
        passage[:70],
        passage[70:],
    ]
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    "window, max_bucket, step",
    [(100, 256, 1 << 17), (100, 2, 999), (7, 40, 99), (100, 256, 70)],
)
def test_removal_matches_brute_force(
    spark, configure, monkeypatch, window, max_bucket, step
):
    monkeypatch.setattr(fragments, "_SLICE_BYTES", step)
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 3 * step)
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1 if max_bucket == 2 else "10m"}
    )
    texts = make_edge_case_corpus()
    removal_masks = removed_by_brute_force(texts, window)
    actual = repeats.remove_repeated_spans(
        documents(spark, texts.items()), window, max_bucket
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        data = np.frombuffer((texts[row.doc_id] or "").encode(), np.uint8)
        is_removed = removal_masks[row.doc_id]
        assert (row.n_bytes, row.kept) == (len(data), data[~is_removed].tobytes())
        assert [bound for span in row.spans for bound in span] == np.flatnonzero(
            np.diff(np.pad(is_removed, 1))
        ).tolist()


@pytest.mark.parametrize("unit", ["=", "ab", "-" * 79 + "\n"])
def test_long_periodic_text_shuffles_few_bytes(spark, unit):
    docs_df = documents(spark, [(1, unit * (2_000_000 // len(unit)))])
    fragments_df = fragments.find_shared_fragments(
        docs_df.selectExpr("doc_id", "binary(text) AS data"), 100, 256, chained=True
    )
    assert fragments_df.selectExpr("sum(length(fragment))").first()[0] < 200_000
    assert rows(repeats.remove_repeated_spans(docs_df)) == [
        (1, 2_000_000, [(len(unit), 2_000_000)], unit.encode())
    ]


def test_long_text_is_split_into_fragments_in_bounded_memory():
    batch = pa.record_batch(
        {"doc_id": [1], "data": [random.Random(1).randbytes(10_000_000)]}
    )
    stub_df = SimpleNamespace(mapInArrow=lambda func, _: func([batch]))
    count, peak_bytes = measure_peak_memory(
        lambda: sum(
            map(len, fragments._locate_fragments(stub_df, 100, 64, chained=True))
        )
    )
    assert count > 10_000_000 / 64 and peak_bytes < 10_000_000


def test_repeat_group_lists_all_occurrences(spark):
    texts = {
        n: f"{prose(n, 4)} {prose(50, 6 + n % 5)} {prose(n % 3 + 60, 5)}".encode()
        for n in range(12)
    }
    groups_df = repeats.find_repeat_groups(
        documents(spark, [(key, text.decode()) for key, text in texts.items()]), 20
    )
    group_sizes = set()
    for (doc_id, start, length, count), group_rows in groupby(
        rows(groups_df), lambda row: row[:4]
    ):
        repeat = texts[doc_id][start : start + length]
        occurrences = [
            (n, pos)
            for n, text in texts.items()
            for pos in range(len(text))
            if text.startswith(repeat, pos)
        ]
        assert (
            [row[4:] for row in group_rows] == occurrences
            and occurrences[0] == (doc_id, start)
            and len(occurrences) == count
        )
        group_sizes.add(count)
    assert 12 in group_sizes and len(group_sizes) > 3


def test_long_shared_passage_forms_single_group(spark):
    passage = prose(7, 300)
    groups_df = repeats.find_repeat_groups(
        documents(spark, [(n, f"{str(n) * n}{passage}{n}") for n in range(1, 6)])
    )
    assert rows(groups_df) == [
        (1, 1, len(passage.encode()), 5, n, n) for n in range(1, 6)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text("a\x00", min_size=3, max_size=9).map(str.encode),
        st.integers(1, 2),
        min_size=1,
    )
)
def test_maximal_repeats_match_brute_force(fragment_counts):
    fragments = list(fragment_counts)
    occurrences = defaultdict(list)
    for index, fragment in enumerate(fragments):
        for start in range(len(fragment)):
            for stop in range(start + 3, len(fragment) + 1):
                adjacent_bytes = fragment[start - 1 : start], fragment[stop : stop + 1]
                occurrences[start, fragment[start:stop]].append(
                    (index, *adjacent_bytes)
                )
    expected = set()
    for (start, repeat), matches in occurrences.items():
        members, before, after = zip(*matches)
        is_maximal = all(
            b"" in context or len(set(context)) > 1 for context in (before, after)
        )
        if (
            is_maximal
            and sum(fragment_counts[fragments[member]] for member in members) > 1
        ):
            expected.add(
                (len(repeat), frozenset((member, start) for member in members))
            )

    data = np.frombuffer(b"".join(fragments), np.uint8)
    bounds = np.cumsum([0, *map(len, fragments)])
    suffixes = sort_suffixes(
        data, bounds, np.zeros(len(fragments)), np.full(len(fragments), 9), 3
    )
    members, sizes, lengths = maximal_repeats(
        suffixes, np.array(list(fragment_counts.values()))
    )
    member_iter = iter(zip(members.fragment, members.offset))
    assert {
        (length, frozenset(next(member_iter) for _ in range(size)))
        for size, length in zip(sizes, lengths)
    } == expected
    assert len(sizes) == len(expected)


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    passage = "x" + prose(1, 40) + "x"
    input_rows = [
        (1, f"é{passage}é"),
        (2, f"A ũ{passage}è Z"),
        (2, "A"),
        (3, None),
        (4, passage),
        (None, "lost"),
    ]
    docs_df = documents(spark, input_rows)
    cleaned_df = repeats.remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(1, f"é{passage}é"), (2, "A  Z"), (3, None), (4, "")]
    assert rows(cleaned_df, "doc_id", "text", "spans") == [
        (*row, "extra") for row in expected
    ]
