import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from holdfast.llm import simhash
from holdfast.llm.components import connected_components
from holdfast.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_connected_components,
    measure_peak_memory,
)
from tests.support import rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components_by_brute_force(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize("max_distance, max_cell", [(3, 1024), (3, 24), (0, 8)])
def test_components_match_brute_force(spark, configure, max_distance, max_cell):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1 if max_cell == 24 else "10m"})
    near_duplicates = [
        f"{prose(n % 2, 300)} {prose(n + 10, n % 9)}" for n in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        *near_duplicates,
        *[prose(5, 20)] * 300,
        *map(prose, range(60), range(60)),
    ]
    texts = dict(zip(random.Random(1).sample(range(-999, 999), len(texts)), texts))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected = components_by_brute_force(fingerprints, max_distance)
    actual = rows(
        simhash.find_near_duplicates(
            documents(spark, texts.items()), 3, max_distance, max_cell
        )
    )
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert actual_unsigned == [
        (doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in sorted(texts)
    ]


def test_long_texts_are_fingerprinted_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(
        simhash, "apply_sliced", lambda func, return_type, max_bytes, texts: func(texts)
    )
    for text in (
        prose(1, 600_000),
        "a " * 2_000_000,
        f"one{' ' * 2_000_000}{'W' * 2_000_000}",
    ):
        actual, peak_bytes = measure_peak_memory(
            lambda: simhash.simhash(pa.array([text]))
        )
        assert actual[0].as_py() % 2**64 == reference_simhash(
            text
        ) and peak_bytes < 4 * len(text)


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_pivot_pruning_has_no_false_negatives(max_distance):
    rng = random.Random(2)
    centers = [rng.getrandbits(64) for _ in range(10)]
    fingerprints = [
        center ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for center in centers
        for n in range(30)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    expected = {
        (b, a)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }
    assert (
        set(
            zip(
                *simhash.find_near_pairs(
                    np.array(fingerprints, np.uint64), max_distance
                )
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (5, "a b c"),
            (3, "A  B\nC"),
            (3, "A  B\nC"),
            (9, None),
            (8, ""),
            (7, "x"),
            (None, "y"),
        ],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and rows(
        deduped_df, "doc_id", "component_id"
    ) == [(n, "extra") for n in (3, 7, 8)]


def test_connected_components_merges_chain_and_star_graphs_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(n, n + 1) for n in range(300, 400)],
        *[(1000, n) for n in range(1001, 1600)],
    ]
    oriented_edges = [sorted(edge, reverse=True) for edge in [*edges, (1500, 999)]]
    edges_df = create_local_df(spark, oriented_edges, "node bigint, parent bigint")
    expected = [*[(n, 0) for n in range(1, 200)], *[(n, 300) for n in range(301, 401)]]
    assert rows(connected_components(edges_df)) == [
        *expected,
        *[(n, 999) for n in range(1000, 1600)],
    ]
