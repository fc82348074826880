"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard of unit vectors.

All operations are vectorized over batches of queries. Nodes must be in random order, so layer ``l``
simply contains the first ``n / degree ** l`` of them. Each layer is a matrix with one row of neighbours
per node, padded with ``NONE``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import concat_ranges, run_offsets

NONE = -1
_QUERIES_PER_BATCH = 256
_VALUES_PER_STEP = 1 << 18
_SPARE_CANDIDATES = 4


class Graph(NamedTuple):
    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the graph by inserting nodes in batches, with ``degree`` links each. Layer 0 allows twice as many."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        layers = [
            np.full((n, degree if level else 2 * degree), NONE, np.int32)
            for level, n in enumerate(sizes)
        ]
        graph = cls(vectors.astype(np.float32), layers)
        n_inserted = 1
        for level in reversed(range(len(sizes))):
            while n_inserted < sizes[level]:
                nodes = np.arange(
                    n_inserted,
                    min(
                        sizes[level],
                        n_inserted + min(1 + n_inserted // 4, _QUERIES_PER_BATCH),
                    ),
                )
                graph._insert(nodes, level, degree, beam)
                n_inserted += len(nodes)
        return graph

    def within(
        self, queries: np.ndarray, min_similarity: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding batches of (query, node) pairs with inner product >= ``min_similarity``.

        If matches fill the beam, it is widened. The search then expands from every match, so it also finds clusters
        larger than the beam. If the beam is at least the number of nodes, an exact brute-force search is used.
        """
        n_nodes = len(self.vectors)
        batch_size = max(1, min(_QUERIES_PER_BATCH, _VALUES_PER_STEP // beam))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            if beam >= n_nodes:
                rows, nodes = np.nonzero(batch @ self.vectors.T >= min_similarity)
                yield start + rows, nodes
                continue
            nearest = np.zeros((len(batch), 1), np.int64)
            for level in reversed(range(len(self.layers))):
                nearest = self._search(
                    level, batch, nearest, max(1, beam // 8) if level else beam
                )
            beam_full = self._products(batch, nearest[:, -1:])[:, 0] >= min_similarity
            if beam_full.any():
                nearest = np.pad(nearest, ((0, 0), (0, 2 * beam)), constant_values=NONE)
                nearest[beam_full] = self._search(
                    0, batch[beam_full], nearest[beam_full], 3 * beam
                )
            rows, cols = np.nonzero(self._products(batch, nearest) >= min_similarity)
            for rows, nodes in self._flood(
                batch, rows, nearest[rows, cols], min_similarity
            ):
                yield start + rows, nodes

    def _search(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a beam search in one layer and return the nearest nodes found for each query, best first."""
        links = self.layers[level]
        rows = np.arange(len(queries))[:, None]
        # Each row ends with a sentinel that is always set. As a flat index, ``NONE`` hits the previous row's sentinel.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NONE] = visited[rows, entry_points] = True
        entry_points = np.pad(
            entry_points,
            ((0, 0), (0, max(0, beam - entry_points.shape[1]))),
            constant_values=NONE,
        )
        best_keys = np.sort(_keys(entry_points, self._products(queries, entry_points)))[
            :, :beam
        ]
        while len(rows):
            active_keys = best_keys[rows[:, 0]]
            neighbours = []
            row_offsets = rows * visited.shape[1]
            for _ in range(max(1, beam // 8)):
                next_index = np.arange(len(active_keys)), (active_keys & 1).argmin(
                    axis=1
                )
                candidates = links.take(
                    _unpack_node_ids(active_keys[next_index]), axis=0
                )
                active_keys[next_index] |= 1
                flat_indices = row_offsets + candidates
                neighbours.append(
                    np.where(visited.take(flat_indices), NONE, candidates)
                )
                visited.ravel()[flat_indices] = True
            candidates = np.hstack(neighbours)
            active_keys = np.hstack(
                [
                    active_keys,
                    _keys(candidates, self._products(queries[rows[:, 0]], candidates)),
                ]
            )
            best_keys[rows[:, 0]] = active_keys = np.sort(active_keys)[:, :beam]
            rows = rows[~(active_keys & 1).all(axis=1)]
        return _unpack_node_ids(best_keys)

    def _flood(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        min_similarity: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, NONE] = visited[rows, nodes] = True
        while len(rows):
            yield rows, nodes
            frontier = []
            for links in self.layers[0].T:
                neighbours = links[nodes]
                unvisited = ~visited[rows, neighbours]
                row, node = np.divmod(
                    np.unique(
                        rows[unvisited] * visited.shape[1] + neighbours[unvisited]
                    ),
                    visited.shape[1],
                )
                visited[row, node] = True
                is_match = (
                    pair_products(queries, row, self.vectors, node) >= min_similarity
                )
                frontier.append((row[is_match], node[is_match]))
            rows, nodes = map(np.concatenate, zip(*frontier))

    def _insert(
        self, nodes: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        queries = self.vectors[nodes]
        nearest = np.zeros((len(nodes), 1), np.int64)
        # Other nodes in this batch are not yet reachable by search, so add them as candidates explicitly.
        peers = np.where(nodes == nodes[:, None], NONE, nodes)
        for level in reversed(range(len(self.layers))):
            nearest = self._search(
                level,
                queries,
                nearest,
                beam if level <= top_level else max(1, beam // 8),
            )
            if level <= top_level:
                links = self.layers[level]
                links[nodes, :degree] = self._diverse(
                    nodes, np.hstack([nearest, peers]), beam, degree
                )
                self._link_back(links, nodes)

    def _link_back(self, links: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse links to each new node. Only neighbours that exceed the maximum degree reselect their links."""
        max_degree = links.shape[1]
        is_mutual = (links[links[nodes]] == nodes[:, None, None]).any(axis=2)
        rows, cols = np.nonzero((links[nodes] != NONE) & ~is_mutual)
        targets = links[nodes[rows], cols]
        order = np.lexsort([cols, targets])
        offsets = run_offsets(targets[order])
        unique_targets = targets[order][offsets[:-1]]
        slots = concat_ranges(0, np.diff(offsets))
        reverse_links = np.full((len(unique_targets), slots.max(initial=0) + 1), NONE)
        reverse_links[
            np.repeat(np.arange(len(unique_targets)), np.diff(offsets)), slots
        ] = nodes[rows[order]]
        candidates = np.sort(
            np.hstack([links[unique_targets], reverse_links[:, :max_degree]])
        )[:, ::-1]
        overflow = (candidates[:, max_degree:] != NONE).any(axis=1)
        links[unique_targets] = candidates[:, :max_degree]
        links[unique_targets[overflow]] = self._diverse(
            unique_targets[overflow],
            candidates[overflow],
            max_degree + _SPARE_CANDIDATES,
            max_degree,
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, beam: int, max_degree: int
    ) -> np.ndarray:
        """Select neighbours: first candidates closer to the node than to any already selected, then the nearest."""
        queries = self.vectors[nodes]
        candidates = np.pad(
            candidates,
            ((0, 0), (0, max(0, max_degree - candidates.shape[1]))),
            constant_values=NONE,
        )
        candidates = _unpack_node_ids(
            np.sort(_keys(candidates, self._products(queries, candidates)))[
                :, : max(beam, max_degree)
            ]
        )
        products = self._products(queries, candidates)
        dominates = np.empty((*candidates.shape, candidates.shape[1]), bool)
        for rows in _batch_slices(len(nodes), candidates.shape[1] * queries.shape[1]):
            vectors = self.vectors.take(candidates[rows], axis=0)
            dominates[rows] = (
                vectors @ vectors.transpose(0, 2, 1) > products[rows, None, :]
            )
        pruned = candidates == NONE
        for col in range(candidates.shape[1] - 1):
            pruned[:, col + 1 :] |= dominates[:, col, col + 1 :] & ~pruned[:, col, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, kind="stable")[:, :max_degree], axis=1
        )

    def _products(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the inner product of each query with each node in its row, or -2 for ``NONE``."""
        products = np.empty(nodes.shape, np.float32)
        for rows in _batch_slices(len(nodes), nodes.shape[1] * queries.shape[1]):
            products[rows] = (
                self.vectors.take(nodes[rows], axis=0) @ queries[rows, :, None]
            )[:, :, 0]
        return np.where(nodes == NONE, np.float32(-2), products)


def pair_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given row pairs, in batches to bound memory use."""
    products = np.empty(len(left_rows), left.dtype)
    for pairs in _batch_slices(len(products), left.shape[1]):
        products[pairs] = np.einsum(
            "ij,ij->i", left[left_rows[pairs]], right[right_rows[pairs]]
        )
    return products


def _batch_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    batch_size = max(1, _VALUES_PER_STEP // values_per_row)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def _keys(nodes: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Pack node ids into keys that sort by descending inner product. Bit 0 marks nodes needing no further expansion."""
    distances = (np.float32(2) - products).view(np.int32).astype(np.int64)
    return distances << 32 | (nodes + 1) << 1 | (nodes == NONE)


def _unpack_node_ids(keys: np.ndarray) -> np.ndarray:
    return ((keys & 0xFFFFFFFF) >> 1) - 1
