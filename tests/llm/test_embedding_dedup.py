from math import inf, nan

import numpy as np
import pytest

from holdfast.llm import embedding_dedup
from holdfast.llm.embedding_dedup import SearchSettings, find_near_duplicate_vectors
from holdfast.llm.hnsw import Graph
from holdfast.llm.queries import embedding_components
from holdfast.session import create_local_df
from holdfast.sources.tables import table_path
from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tests.support import physical_plan, rows

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, records):
    return with_conflicting_columns(
        create_local_df(spark, list(records), "vec_id bigint, embedding array<double>")
    )


@pytest.fixture(scope="module")
def planted():
    """Generate random vectors with neighbours on both sides of the threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1500, 32)))
    neighbours = base[:400] + 0.085 * rng.normal(size=(400, 32))
    cluster = base[500] + 0.01 * rng.normal(size=(300, 32))
    vectors = rng.permutation(
        np.vstack([base, neighbours, cluster, base[[0] * 300], 5 * base[600:620]])
    )
    return vectors, (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_search_has_no_false_positives_and_high_recall(spark, tmp_path, planted):
    vectors, adjacency = planted
    make_embeddings_df(spark, enumerate(vectors.tolist())).write.parquet(
        table_path(tmp_path, "embeddings")
    )
    result = embedding_components(spark, str(tmp_path))
    _, n_links, components, is_kept, _, recall = map(np.array, zip(*rows(result)))
    expected_links = adjacency.sum(axis=1)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert (n_links <= expected_links).all() and n_links.sum() % 2 == 0
    assert (
        n_links[expected_links > 0] / expected_links[expected_links > 0]
    ).mean() > 0.99 and n_links[expected_links == 1].mean() > 0.98
    assert all(
        roots[vec_id] == roots[component] for vec_id, component in enumerate(components)
    )
    assert (
        is_kept == (components == np.arange(len(vectors)))
    ).all() and is_kept.sum() <= len(set(roots.values())) + 4
    assert recall.min() >= 0.95


def test_beam_widens_until_low_quality_index_meets_min_recall(
    spark, configure, planted
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    vectors, adjacency = planted
    settings = SearchSettings(
        degree=2, build_beam=2, first_beam=1, min_recall=1.0, max_shard_rows=500
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), settings
    )
    _, n_links, _, _, beam, recall = map(np.array, zip(*rows(result)))
    assert (
        beam.min() > 8 and recall.min() == 1 and n_links.sum() > 0.999 * adjacency.sum()
    )


def test_direct_shard_reads_avoid_shuffle_and_match_shuffled_results(
    spark, monkeypatch, planted
):
    records = [
        (vec_id, vector[: 32 - vec_id % 2])
        for vec_id, vector in enumerate(planted[0][:600].tolist())
    ]
    distinct_df = make_embeddings_df(spark, records).selectExpr(
        "0 AS content", "vec_id AS node", "1L AS copies", "embedding"
    )
    settings = SearchSettings(min_shards=5)
    direct_df = embedding_dedup._search_all_shards(distinct_df, settings)
    assert "Exchange" not in physical_plan(direct_df)
    assert embedding_dedup._search_all_shards(distinct_df.limit(0), settings).isEmpty()
    monkeypatch.setattr(embedding_dedup, "tasks_can_open", lambda uri: False)
    direct_rows = rows(direct_df)
    assert direct_rows == rows(
        embedding_dedup._search_all_shards(distinct_df, settings)
    )
    assert len(direct_rows) == 5 * len(records) and any(
        n_links for _, _, n_links, *_ in direct_rows
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [inf, 1.0],
    ]
    valid = {
        20: [1.0, 0.0],
        21: [1e300, 1e299],
        22: [1e-300, -0.0],
        23: [-1.0, 0.0],
        24: [1.0, 0.0, 0.0],
        25: [2.0],
    }
    records = [
        *enumerate(invalid),
        *valid.items(),
        (20, [1.0, 0.0]),
        (23, None),
        (None, [1.0, 0.0]),
    ]
    matched = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), 23, 24, 25]
    ]
    assert rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, records)), *RESULT_COLUMNS
    ) == sorted(matched + singletons)


def test_cosine_similarity_threshold_is_inclusive(spark):
    # The second vector has a norm of exactly 10, and the third is slightly less similar to the first.
    records = enumerate(
        [[1.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0], [9.0, -3.0, -3.0, -1.000001]]
    )
    assert rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, records)),
        "vec_id",
        "component_id",
    ) == [(0, 0), (1, 0), (2, 2)]


def test_hnsw_search_traverses_layers_and_returns_unique_pairs():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(2000, 8)))
    graph = Graph.build(vectors, degree=8, beam=32)
    queries = l2_normalize(rng.normal(size=(300, 8)))
    actual = [
        pair for batch in graph.within(queries, 0.8, beam=8) for pair in zip(*batch)
    ]
    expected = set(map(tuple, np.argwhere(queries @ vectors.T >= 0.79999)))
    assert [len(layer) for layer in graph.layers] == [2000, 250, 31, 3]
    assert (
        len(actual) == len(set(actual)) > 0.98 * len(expected)
        and set(actual) <= expected
    )
