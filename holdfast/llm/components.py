"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from holdfast.llm.arrays import rebatch_by_key
from holdfast.operators.skew import join_skewed
from holdfast.sources.storage import materialize

_EDGES_PER_BLOCK = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, parent)`` with ``parent < node``, map each ``node`` to the smallest id in its component.

    Two steps alternate until the graph is a set of stars (based on Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Each task contracts a block of edges into one star per component, then pointer
    jumping redirects each edge to the node's grandparent. Edges are partitioned by their larger endpoint, so the
    centre of a large star does not cause skew. Each iteration is materialized, which also truncates the lineage.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "node", _EDGES_PER_BLOCK):
            node_ids, endpoints = np.unique(
                np.concatenate(block.columns), return_inverse=True
            )
            yield build_star_edges(
                node_ids,
                union_components(np.arange(len(node_ids)), *np.split(endpoints, 2)),
            )

    while True:
        partitioned = (
            edges.select("node", "parent")
            .distinct()
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = materialize(
            partitioned.mapInArrow(contract, "node bigint, parent bigint")
        )
        endpoints = edges.union(edges.select("parent", lit(None)))
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("grandparent"), count("*").alias("size")
        )
        # In a star, every non-root node has exactly one parent and no children.
        unconverged = materialize(
            nodes.where("grandparent IS NOT NULL AND size > 1").withColumnRenamed(
                "node", "parent"
            )
        )
        if unconverged.isEmpty():
            return edges
        joined = join_skewed(edges, unconverged, ["parent"], "size", ["node"], "left")
        edges = joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the sets of each ``(left, right)`` pair with an in-memory union-find.

    Both ``roots`` and the result map each element to the smallest member of its set.
    """
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return roots
        left, right = (
            np.maximum(left, right)[disjoint],
            np.minimum(left, right)[disjoint],
        )
        np.minimum.at(roots, left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def build_star_edges(node_ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root. ``node_ids`` must be in ascending order."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": node_ids[non_roots], "parent": node_ids[roots[non_roots]]}
    )
