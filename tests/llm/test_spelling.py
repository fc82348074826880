"""Test spelling variant grouping against a brute-force reference. Words are synthetic, many deliberately misspelled."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm import spelling
from holdfast.session import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows


def make_word_counts_df(spark, word_counts):
    return with_conflicting_columns(
        create_local_df(spark, list(word_counts), "word string, n bigint").repartition(
            3
        )
    )


def one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    deletions = (longer[:pos] + longer[pos + 1 :] for pos in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def groups_by_brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


@pytest.mark.parametrize("max_block", [spelling.MAX_BLOCK, 12])
def test_groups_match_brute_force_for_any_block_size(spark, configure, max_block):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1 if max_block == 12 else "10m"}
    )
    rng, long_word = random.Random(1), "ab" * 20_000
    words = [
        "".join(rng.choices("abé😀", [4, 4, 1, 1], k=rng.randrange(10)))
        for _ in range(900)
    ]
    counts = {
        word: 5 ** rng.randrange(6)
        for word in [
            *words,
            long_word,
            long_word[1:],
            f"{long_word[:-1]}é",
            long_word[::-1],
        ]
    }
    expected = groups_by_brute_force(counts)
    assert (
        rows(
            spelling.group_variants(
                make_word_counts_df(spark, counts.items()), max_block=max_block
            )
        )
        == expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_group_variants_handles_ties_thresholds_and_invalid_input(spark):
    input_rows = [
        ("colour", 50),
        ("colous", 50),
        ("coloux", 4),
        ("coloux", 6),
        ("color", 11),
        ("coloru", 900),
    ]
    variants_df = spelling.group_variants(
        make_word_counts_df(
            spark, [*input_rows, (None, 9), ("colouz", None), ("colouy", 0)]
        )
    )
    assert rows(variants_df) == [
        ("color", "coloru", "coloru", 11, 2, 900),
        ("coloru", None, "coloru", 900, 1, None),
        ("colour", None, "colour", 50, 3, None),
        ("colous", None, "colous", 50, 2, None),
        ("coloux", "colour", "colour", 10, 2, 50),
    ]
    assert spelling.group_variants(make_word_counts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="form_ratio"):
        spelling.group_variants(make_word_counts_df(spark, []), form_ratio=1)


def test_long_common_prefix_does_not_create_oversized_blocks(spark):
    word_counts = [
        ("thesamestart" + "".join(suffix), 5) for suffix in product("abcdef", repeat=4)
    ]
    blocks_df = spelling._blocks(
        spelling._build_vocabulary(make_word_counts_df(spark, word_counts)), 50
    )
    assert max(size for _, size in rows(blocks_df.groupBy("block").count())) <= 50
    assert (
        spelling.find_one_edit_pairs(
            make_word_counts_df(spark, word_counts), 50
        ).count()
        == len(word_counts) * 4 * 5
    )


@given(st.lists(st.text("abc", max_size=5), min_size=1))
def test_gram_matrix_candidates_include_all_one_edit_pairs(words):
    counts = np.array(
        [[word.count(letter) for letter in "abc"] for word in words], float
    )
    candidates = {
        pair
        for block in spelling.find_candidate_pairs(counts, np.arange(len(words)))
        for pair in zip(*block)
    }
    pairs = list(product(range(len(words)), repeat=2))
    assert candidates == {
        (a, b) for a, b in pairs if 0 < ((counts[a] - counts[b]) ** 2).sum() <= 2
    }
    assert candidates >= {
        (a, b) for a, b in pairs if one_edit_apart(words[a], words[b])
    }


def test_extracts_maximal_latin_letter_runs_from_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLES écoles×2 Straße-short ŒUVRES",
        "x " * 300_000 + "Ending ENDING",
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, "ending"), (0, "ending")])
    actual = dict(
        rows(
            spelling.count_words(
                spelling.extract_word_occurrences(docs_df), min_count=1
            )
        )
    )
    singletons = [
        "a" * 3001,
        "spaces",
        "stanbul",
        "startoftext",
        "Écoles",
        "écoles×",
        "straße",
    ]
    assert actual == dict.fromkeys(singletons, 1) | {"endoftext": 2, "ending": 4}
