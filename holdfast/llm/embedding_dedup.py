"""Near-duplicate vector detection with one hierarchical navigable small world (HNSW) graph per shard.

Exact duplicates are counted and collapsed first. The distinct vectors are hash-partitioned into shards, which
also spreads dense clusters evenly, and a graph is built for each shard. Every shard is then queried against
every shard: a task reads two stored shards and searches in both directions, so an edge found from either
endpoint counts for both. It verifies each pair in double precision and returns counts and a spanning forest
instead of the pairs. Shards are replicated through a shuffle only if tasks cannot access the scratch space.

Before each search, recall is measured against brute force and the beam width is doubled until recall is
high enough. The cost grows with the number of vectors times the number of shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from holdfast.errors import require_columns
from holdfast.llm.arrays import lengths_to_offsets, concat_ranges, rebatch_by_key
from holdfast.llm.components import connected_components, union_components
from holdfast.llm.documents import deduplicate_by_key
from holdfast.llm.hnsw import Graph, pair_products
from holdfast.operators.skew import join_skewed
from holdfast.session import parallelism
from holdfast.sources.filesystem import resolve_filesystem, tasks_can_open
from holdfast.sources.storage import (
    Folder,
    materialize,
    materialize_steps,
    scratch_path,
)

# The graph uses single precision, so the candidate search lowers the threshold by this tolerance.
_ROUNDING = 1e-4
_MAX_SHARD_VALUES = 1 << 22
_TASKS_PER_CORE = 16
_FINDINGS = "node bigint, root bigint, n_links bigint, beam int, recall double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the near-duplicate search.

    ``max_shard_rows`` bounds memory use per task; shards of high-dimensional vectors hold fewer rows.

    Recall is measured on ``audit_size`` real queries. Since real matches may be too rare to measure, it is also
    measured on as many synthetic probes, each just within the threshold of a vector in the shard. Both sets must
    reach ``min_recall``.
    """

    threshold: float = 0.9
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    min_recall: float = 0.95
    audit_size: int = 200
    min_shards: int = 3
    max_shard_rows: int = 32_768


class _Shard(NamedTuple):
    names: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: Graph


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept``, the tuned ``beam`` and measured ``recall`` per ``vec_id``.

    Two rows are linked if the cosine similarity of their ``embedding`` values is at least the threshold.
    ``component_id`` is the smallest id in the row's connected component, and the row with that id is kept.
    ``beam`` and ``recall`` are the maximum beam width and minimum recall across the searches for the row's vector.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. Rows with a null ``vec_id`` are dropped, and duplicate ids keep the greatest
    vector. Extra columns are ignored, and empty input produces empty output.
    """
    require_columns(embeddings, ["vec_id", "embedding"], "the embeddings")

    def build_result() -> DataFrame:
        inputs = embeddings.selectExpr("CAST(vec_id AS bigint) AS vec_id", "embedding")
        is_finite = (
            "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
        )
        is_valid = expr(f"{is_finite} AND exists(embedding, value -> value != 0)")
        content_hash = when(
            is_valid, struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
        )
        rows = deduplicate_by_key(inputs, "vec_id", "embedding").withColumn(
            "content", content_hash
        )
        valid = rows.where("content IS NOT NULL")
        invalid = rows.where("content IS NULL").select("vec_id")
        unique_vectors = valid.groupBy("content").agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
        unique_vectors = materialize(unique_vectors)

        search_results = materialize(_search_all_shards(unique_vectors, settings))
        node_stats = search_results.groupBy("node").agg(
            F.sum("n_links").alias("n_links"),
            F.max("beam").alias("beam"),
            F.min("recall").alias("recall"),
        )
        roots = connected_components(
            search_results.where("root < node").selectExpr("node", "root AS parent")
        )
        groups = materialize(
            unique_vectors.drop("embedding")
            .join(node_stats, "node")
            .join(roots, "node", "left")
        )
        members = join_skewed(
            valid.drop("embedding"), groups, ["content"], "copies", ["vec_id"]
        )
        return members.unionByName(invalid, allowMissingColumns=True).selectExpr(
            "vec_id",
            "coalesce(n_links + copies - 1, 0) AS n_links",
            "coalesce(parent, node, vec_id) AS component_id",
            "vec_id = component_id AS kept",
            "beam",
            "recall",
        )

    return materialize_steps(embeddings.sparkSession, build_result)


def _search_all_shards(vectors: DataFrame, settings: SearchSettings) -> DataFrame:
    n_rows, n_values = vectors.agg(count("*"), F.sum(size("embedding"))).first()
    n_shards = max(
        settings.min_shards,
        -(-n_rows // settings.max_shard_rows),
        -(-(n_values or 0) // _MAX_SHARD_VALUES),
    )
    max_tasks = _TASKS_PER_CORE * parallelism(vectors.sparkSession)

    def partition_by_task(df: DataFrame, n_tasks: int, *sort_cols: str) -> DataFrame:
        """Repartition by task and sort each partition into one group per task and vector dimension."""
        partitioned = df.repartitionById(
            min(n_tasks, max_tasks), pmod("task", lit(max_tasks)).cast("int")
        )
        return partitioned.withColumn(
            "group", xxhash64("task", size("embedding"))
        ).sortWithinPartitions("group", *sort_cols)

    def build_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            graph = Graph.build(
                _l2_normalize(_to_scaled_matrix(batch)),
                settings.degree,
                settings.build_beam,
            )
            yield batch.drop_columns("group").append_column(
                "links", _adjacency_lists(graph)
            )

    def search_shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            shards = [
                _load(shard_batch, settings.degree)
                for shard_batch in rebatch_by_key([batch], "shard")
            ]
            if len(shards) == 2 or batch["shard"][0] == batch["partner"][0]:
                yield _compare_shards(shards, settings)

    nodes = vectors.drop("content").selectExpr(
        "*", "xxhash64(node) AS order", f"pmod(order, {n_shards}) AS task"
    )
    schema = nodes.withColumn("links", lit(None).cast("array<int>")).schema
    graphs = partition_by_task(nodes, n_shards, "order").mapInArrow(
        build_graphs, schema
    )
    folder = Folder(vectors.sparkSession, scratch_path(vectors.sparkSession, "graphs"))
    if tasks_can_open(uri := folder.uri()):
        graphs.write.partitionBy("task").parquet(uri)
        shard_uris = [
            f"{uri}/{name}" for name in folder.names() if name.startswith("task=")
        ]
        n_pairs = len(shard_uris) * (len(shard_uris) + 1) // 2
        pairs = vectors.sparkSession.range(
            n_pairs, numPartitions=max(1, min(n_pairs, max_tasks))
        )
        return pairs.mapInArrow(
            partial(_search_stored_shards, shard_uris, settings), _FINDINGS
        )

    paired = materialize(graphs).selectExpr(
        "*", "task AS shard", f"explode(sequence(0L, {n_shards - 1})) AS partner"
    )
    low = least("shard", "partner")
    high = greatest("shard", "partner")
    paired = paired.withColumn("task", shiftright(high * (high + 1), 1) + low)
    return partition_by_task(
        paired, n_shards * (n_shards + 1) // 2, "shard", "order"
    ).mapInArrow(search_shuffled, _FINDINGS)


def _search_stored_shards(
    uris: list[str], settings: SearchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare pairs of stored shards, identified by their row-major index in a lower triangular matrix.

    Consecutive pairs in a row share a shard, which is cached to avoid reloading it.
    """

    @lru_cache(2)
    def load_by_dimension(shard_index: int) -> dict[int, _Shard]:
        filesystem, path = resolve_filesystem(uris[shard_index])
        table = pq.read_table(
            path, filesystem=filesystem, partitioning=None, use_threads=False
        )
        table = table.append_column("length", pc.list_value_length(table["embedding"]))
        ordered = (
            table.sort_by([("length", "ascending"), ("order", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        return {
            batch["length"][0].as_py(): _load(batch, settings.degree)
            for batch in rebatch_by_key(ordered, "length")
        }

    for pair_id in (
        pair_id for batch in batches for pair_id in batch["id"].to_pylist()
    ):
        high = (isqrt(8 * pair_id + 1) - 1) // 2
        sides = [
            load_by_dimension(index)
            for index in dict.fromkeys([high, pair_id - high * (high + 1) // 2])
        ][::-1]
        for dimension in sides[0].keys() & sides[-1].keys():
            yield _compare_shards([side[dimension] for side in sides], settings)


def _compare_shards(shards: list[_Shard], settings: SearchSettings) -> pa.RecordBatch:
    """Find near-duplicates between two shards or within one, tracking candidates in a bitmap to bound memory use."""
    left, right = shards[0], shards[-1]
    candidates = np.zeros((len(left.names), -(-len(right.names) // 8)), np.uint8)

    def mark_candidates(rows: np.ndarray, columns: np.ndarray) -> None:
        np.bitwise_or.at(
            candidates, (rows, columns >> 3), (128 >> (columns & 7)).astype(np.uint8)
        )

    tuning_results = []
    for query_shard, target_shard in zip(shards, reversed(shards)):
        queries = query_shard.graph.vectors
        beam, recall = _tune_beam_width(target_shard.graph, queries, settings)
        tuning_results.append((beam, recall))
        for query_indices, match_indices in target_shard.graph.within(
            queries, settings.threshold - _ROUNDING, beam
        ):
            if query_shard is left:
                mark_candidates(query_indices, match_indices)
            if query_shard is right:
                mark_candidates(match_indices, query_indices)

    node_ids = np.concatenate([shard.names for shard in shards])
    sort_order = np.argsort(node_ids)
    right_offset = len(node_ids) - len(right.names)
    rank = np.argsort(sort_order)
    roots = np.arange(len(node_ids))
    n_links = np.zeros(len(node_ids), np.int64)
    for rows, columns in _verify_candidate_pairs(
        candidates, left, right, settings.threshold
    ):
        np.add.at(n_links, rows, right.copies[columns])
        np.add.at(n_links, right_offset + columns, left.copies[rows])
        roots = union_components(roots, rank[rows], rank[right_offset + columns])
    beams, recalls = np.repeat(
        tuning_results, [len(shard.names) for shard in shards], axis=0
    ).T
    columns = [
        node_ids,
        node_ids[sort_order[roots[rank]]],
        n_links,
        beams.astype(np.int32),
        recalls.copy(),
    ]
    return pa.record_batch(columns, ["node", "root", "n_links", "beam", "recall"])


def _verify_candidate_pairs(
    candidates: np.ndarray, left: _Shard, right: _Shard, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of unique candidate pairs whose exact cosine similarity meets the threshold, without self-pairs."""
    left_sq_norms, right_sq_norms = (
        (shard.vectors**2).sum(axis=1) for shard in (left, right)
    )
    candidate_rows = np.flatnonzero(candidates.any(axis=1))
    for block in np.array_split(candidate_rows, 1 + len(candidate_rows) // 64):
        rows, columns = np.nonzero(np.unpackbits(candidates[block], axis=1))
        rows = block[rows]
        dot_products = pair_products(left.vectors, rows, right.vectors, columns)
        is_match = (
            dot_products / np.sqrt(left_sq_norms[rows] * right_sq_norms[columns])
            >= threshold
        )
        is_match &= (left is not right) | (rows < columns)
        yield rows[is_match], columns[is_match]


def _tune_beam_width(
    graph: Graph, queries: np.ndarray, settings: SearchSettings
) -> tuple[int, float]:
    """Double the beam width until recall against brute force reaches ``min_recall`` or the beam covers the graph.

    Returns the final beam width and its recall.
    """
    rng = np.random.default_rng(0)
    min_similarity = settings.threshold - _ROUNDING
    sample = rng.choice(queries, min(settings.audit_size, len(queries)), replace=False)
    targets = rng.choice(graph.vectors, settings.audit_size).astype(float)
    orthogonal = rng.normal(size=targets.shape)
    orthogonal = _l2_normalize(
        orthogonal - targets * (orthogonal * targets).sum(axis=1, keepdims=True)
    )
    probes = targets * settings.threshold + orthogonal * np.sqrt(
        max(0, 1 - settings.threshold**2)
    )
    eval_queries = np.concatenate([sample, probes], dtype=np.float32)
    expected_counts = (eval_queries @ graph.vectors.T >= min_similarity).sum(axis=1)

    beam = settings.first_beam
    while True:
        hit_counts = np.zeros(len(eval_queries))
        for query_indices, _ in graph.within(eval_queries, min_similarity, beam):
            hit_counts += np.bincount(query_indices, minlength=len(eval_queries))
        subsets = zip(
            np.split(hit_counts, [len(sample)]),
            np.split(expected_counts, [len(sample)]),
        )
        recall = min(
            [
                1.0,
                *(
                    (hits[total > 0] / total[total > 0]).mean()
                    for hits, total in subsets
                    if total.any()
                ),
            ]
        )
        if recall >= settings.min_recall or beam >= len(graph.vectors):
            return beam, recall
        beam *= 2


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two to avoid overflow and underflow when squared."""
    vectors = (
        batch["embedding"].flatten().to_numpy().astype(float).reshape(len(batch), -1)
    )
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _adjacency_lists(graph: Graph) -> pa.Array:
    """Return each node's neighbours across all layers that contain it, lowest layer first."""
    sizes = sum(
        np.pad(np.full(*layer.shape), (0, len(graph.vectors) - len(layer)))
        for layer in graph.layers
    )
    offsets = lengths_to_offsets(sizes)
    layer_offset = 0
    neighbours = np.empty(offsets[-1], np.int32)
    for layer in graph.layers:
        neighbours[
            concat_ranges(offsets[: len(layer)] + layer_offset, np.full(*layer.shape))
        ] = layer.ravel()
        layer_offset += layer.shape[1]
    return pa.ListArray.from_arrays(offsets, neighbours)


def _load(batch: pa.RecordBatch, degree: int) -> _Shard:
    layers, layer_offset, width = [], 0, 2 * degree
    while len(
        layer := pc.list_slice(
            batch["links"], layer_offset, layer_offset + width
        ).flatten()
    ):
        layers.append(layer.to_numpy().reshape(-1, width))
        layer_offset, width = layer_offset + width, degree
    vectors = _to_scaled_matrix(batch)
    graph = Graph(_l2_normalize(vectors).astype(np.float32), layers)
    return _Shard(batch["node"].to_numpy(), batch["copies"].to_numpy(), vectors, graph)
