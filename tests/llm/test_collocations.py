"""Test frequent phrases and collocations against brute-force references. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from holdfast.llm import collocations, phrases
from holdfast.session import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import rows


def corpus(spark, texts):
    return with_conflicting_columns(
        create_local_df(spark, list(texts), "lang string, text string").repartition(2)
    )


def make_edge_case_texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(2)
    words = [
        "a",
        "A",
        "É",
        "é",
        "x\0",
        "x",
        "same-start-1-same-end",
        "same-start-2-same-end",
        "New York City",
        "a a",
    ]
    separators = [*"\t.,;:!?\n\v\f\r", "  ", *" " * 40]

    def generate_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )

    duplicates = [("de", "all the copies fall into one single shard")] * 9
    random_texts = [
        (rng.choice(["en", "de", "und", "", None]), generate_text()) for _ in range(120)
    ]
    return [*random_texts, *duplicates, *[("x", text) for text in EDGE_CASE_TEXTS]]


def counts_by_brute_force(texts, min_count: int) -> dict[tuple[str, tuple], int]:
    counts = Counter()
    for lang, text in texts:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words, lang = tuple(re.findall("[^ \t]+", segment)), (
                "und" if lang is None else lang
            )
            for size in range(6):
                counts.update(
                    (lang, words[start : start + size])
                    for start in range(len(words) - max(size, 1) + 1)
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def collocations_by_brute_force(texts, min_count: int, top_k: int) -> list[tuple]:
    counts = counts_by_brute_force(texts, min_count)
    subsumed = set()
    scored = []
    for (lang, words), count in counts.items():
        subphrases = {
            (lang, words[start:stop]) for start in range(5) for stop in range(start, 6)
        } - {(lang, words)}
        subsumed |= {key for key in subphrases if count >= counts[key]}
    for (lang, words), phrase_count in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            total = counts[lang, ()]
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                splits,
                key=lambda split: 1000 * phrase_count * total // (split[0] * split[1]),
            )
            scored.append(
                (
                    lang,
                    " ".join(words),
                    phrase_count,
                    left,
                    right,
                    total,
                    1000 * phrase_count * total // (left * right),
                )
            )
    ranks, ranked = Counter(), []
    for lang, *row in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked += [(lang, ranks[lang], *row)] * (ranks[lang] <= top_k)
    return sorted(ranked)


@pytest.mark.parametrize(
    "shards, slot_bits, stretch_bytes", [(1, 24, 1 << 20), (4, 24, 50), (3, 6, 1000)]
)
def test_counts_are_exact_across_shard_slot_and_chunk_settings(
    spark, monkeypatch, shards, slot_bits, stretch_bytes
):
    monkeypatch.setattr(phrases, "_STRETCH_BYTES", stretch_bytes)
    actual = phrases.frequent_phrases(
        corpus(spark, make_edge_case_texts()), 4, shards=shards, slot_bits=slot_bits
    )
    expected = counts_by_brute_force(make_edge_case_texts(), 4).items()
    assert rows(actual.drop("first_step")) == sorted(
        (lang, " ".join(words), len(words), n) for (lang, words), n in expected
    )


def test_longer_phrase_counting_starts_before_subphrases_finish_all_shards(spark):
    texts = [("en", f"one two three four five {n}") for n in range(400)]
    actual = phrases.frequent_phrases(corpus(spark, texts), 10, shards=8).where(
        "phrase LIKE 'one%'"
    )
    assert rows(actual, "n_words", "first_step", "count") == [
        (size, size - 1, 400) for size in range(1, 6)
    ]


def test_collocations_match_brute_force(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    actual = rows(
        collocations.mine_collocations(corpus(spark, make_edge_case_texts()), 4, top=40)
    )
    assert actual == collocations_by_brute_force(make_edge_case_texts(), 4, 40)
    top_phrases = {row[2] for row in actual}
    assert (
        "new york city" in top_phrases
        and "new york" not in top_phrases
        and max(row[1] for row in actual) == 40
    )


def test_counts_overlapping_occurrences_in_very_long_text(spark):
    actual = phrases.frequent_phrases(
        corpus(spark, [(None, "La " * 1_500_000)]), max_words=3, shards=1
    )
    expected = [
        ("und", " ".join(["la"] * size), 1_500_001 - max(size, 1)) for size in range(4)
    ]
    assert rows(actual, "lang", "phrase", "count") == expected


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 - 1
    left = 10**15 + 7
    right = 3 * 10**15 + 1
    total = 9 * 10**16 + 1
    counts = [
        ("en", "", 0, total),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, phrase_count),
    ]
    schema = "lang string, phrase string, n_words int, count bigint"
    scored = collocations.score_phrases(create_local_df(spark, counts, schema))
    assert rows(scored) == [
        (
            "en",
            "a b",
            phrase_count,
            left,
            right,
            total,
            1000 * phrase_count * total // (left * right),
        )
    ]


def test_texts_without_words_have_no_collocations(spark):
    assert (
        collocations.mine_collocations(
            corpus(spark, [(None, None), ("en", ""), ("en", " . ")]), 1
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="positive"):
        phrases.frequent_phrases(corpus(spark, []), min_count=0)
