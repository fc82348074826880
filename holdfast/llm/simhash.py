"""Near-duplicate document detection using SimHash and pivot distance tables.

A pivot table stores each fingerprint's Hamming distance to a fixed set of pivots. By the triangle inequality,
the largest difference between two rows is a lower bound on the distance between their fingerprints. Pairs
whose bound exceeds the threshold are pruned, and exact distances are computed only for the remaining candidates.

Each table is searched by one task, so distinct fingerprints are first partitioned into cells (LSH buckets) of
bounded size. With ``max_distance + 1`` bands, near-duplicate fingerprints match on at least one whole band and
share its cell. No match is missed, and pairs are never emitted as rows: a cell returns at most one edge per member.

Null text is treated as empty. A text without words has fingerprint 0, which is matched like any other. Rows with
a null ``doc_id`` are dropped, and duplicate ids keep the greatest text. Empty input produces empty output.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
)

from holdfast.llm.arrays import apply_sliced, splitmix64, rebatch_by_key
from holdfast.llm.components import (
    connected_components,
    build_star_edges,
    union_components,
)
from holdfast.llm.documents import deduplicate_by_key, deduplicate_texts
from holdfast.operators.skew import join_skewed
from holdfast.session import parallelism
from holdfast.sources.storage import materialize, materialize_steps

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_CELL = 1024
_SEED = 42
_SLICE_BYTES = 4 << 20
# Each chunk extends to the end of a word and has too few words for the bit counts to overflow uint16.
_STEP = re.compile(rb".{1,65536}+\S*+", re.DOTALL)

_PIVOTS = splitmix64(np.arange(1, 33, dtype=np.uint64))
# Number of pivots checked against all pairs in a cell; the rest only filter the remaining candidates.
_FIRST_PIVOTS = 8


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a ``bigint``: a bit is set if over half the shingle hashes have it set.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is a sequence of consecutive words joined
    by spaces, or all words if there are too few. Duplicate shingles are counted, and the hash is XXH64 with seed
    42. Texts of any length are processed in chunks, using about twice their size in memory.
    """

    def count_bit_votes(words: list[bytes], size: int) -> np.ndarray:
        """Return, for each bit, the number of shingle hashes with it set minus the number with it unset."""
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(size))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        return 2 * bit_counts.astype(np.int64) - len(hashes)

    def fingerprint_text(data: bytes) -> np.ndarray:
        words, votes = [], []
        for chunk in _STEP.finditer(data):
            words += chunk[0].lower().split()
            if len(words) >= shingle_words:
                votes.append(count_bit_votes(words, shingle_words))
                words = words[len(words) - shingle_words + 1 :]
        return np.packbits(
            (sum(votes) if votes else count_bit_votes(words, len(words))) > 0
        )

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            np.concatenate(list(map(fingerprint_text, encoded))).view("<i8")
        )

    return apply_sliced(fingerprint_batch, "bigint", _SLICE_BYTES, text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_cell: int = MAX_CELL,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``max_cell`` limits the number
    of rows in a pivot table and does not affect the result.
    """

    def build_components() -> DataFrame:
        fingerprints = materialize(
            deduplicate_texts(docs).select(
                "doc_id", simhash("text", shingle_words).alias("fingerprint")
            )
        )
        nodes = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
        nodes = materialize(nodes)
        edges = _find_edges(
            _cells(nodes.drop("copies"), max_distance, max_cell), max_distance
        )
        components = materialize(
            nodes.join(connected_components(edges).hint("shuffle_hash"), "node", "left")
        )
        members = join_skewed(
            fingerprints, components, ["fingerprint"], "copies", ["doc_id"]
        )
        return members.select(
            "doc_id", "fingerprint", coalesce("parent", "node").alias("component_id")
        )

    return materialize_steps(docs.sparkSession, build_components)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates, preserving all columns."""
    docs = deduplicate_by_key(docs)
    duplicates = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        duplicates.hint("shuffle_hash"),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def find_near_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of unsigned fingerprints within ``max_distance``. Runs inside a task."""
    pivot_table = np.bitwise_count(_PIVOTS[:, None] ^ fingerprints).astype(np.int8)
    is_candidate = np.tri(len(fingerprints), k=-1, dtype=bool)
    for distances in pivot_table[:_FIRST_PIVOTS]:
        is_candidate &= abs(distances[:, None] - distances) <= max_distance
    left, right = np.nonzero(is_candidate)
    for pivot_batch in map(
        np.array, batched(pivot_table[_FIRST_PIVOTS:], _FIRST_PIVOTS)
    ):
        within_bound = (
            abs(pivot_batch[:, left] - pivot_batch[:, right]).max(axis=0)
            <= max_distance
        )
        left = left[within_bound]
        right = right[within_bound]
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[is_match], right[is_match]


def _cells(nodes: DataFrame, max_distance: int, max_cell: int) -> DataFrame:
    """Assign fingerprints to cells of at most ``max_cell`` rows so that every near-duplicate pair shares a cell.

    The first pass uses only as many bits as uniformly distributed fingerprints would need. A cell that is still
    oversized, e.g. due to a large cluster of near duplicates, is split again on all bits that vary within it.
    """
    n_bands, n_nodes = max_distance + 1, nodes.count()
    initial_bits = min(64, n_bands * max(1, (2 * n_nodes // max_cell).bit_length()))
    masks = np.array(
        [
            sum(1 << bit for bit in range(band, initial_bits, n_bands))
            for band in range(n_bands)
        ],
        np.uint64,
    )
    pending = _assign_lsh_buckets(
        nodes.withColumns({"cell": lit(0), "masks": lit(masks.view(np.int64))})
    )
    completed = []
    while True:
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        cell_stats = pending.groupBy("cell").agg(count("*").alias("size"), varying_bits)
        oversized = cell_stats.where(
            (col("size") > max_cell) & (bit_count("varying") >= n_bands)
        )
        oversized = materialize(oversized.select("cell", "size", _band_masks(n_bands)))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, pending)
        flagged = materialize(
            join_skewed(pending, oversized, ["cell"], "size", ["node"], "left")
        )
        completed.append(flagged.where("size IS NULL").select(*pending.columns))
        pending = _assign_lsh_buckets(flagged.where("size IS NOT NULL"))


def _band_masks(n_bands: int) -> Column:
    """Distribute the set bits of ``varying`` round-robin into disjoint ``masks``, one per band."""
    bits = "filter(transform(sequence(0, 63), place -> varying & shiftleft(1L, place)), bit -> bit != 0)"
    mask = f"aggregate(filter({bits}, (bit, turn) -> turn % {n_bands} = own), 0L, (mask, bit) -> mask | bit)"
    return expr(f"transform(sequence(0, {n_bands - 1}), own -> {mask}) AS masks")


def _assign_lsh_buckets(df: DataFrame) -> DataFrame:
    exploded = df.select("cell", "fingerprint", "node", explode("masks").alias("mask"))
    return exploded.selectExpr(
        "xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint", "node"
    )


def _find_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in rebatch_by_key(batches, "cell"):
            left, right = find_near_pairs(
                cell["fingerprint"].to_numpy().view(np.uint64), max_distance
            )
            if len(left):
                yield build_star_edges(
                    cell["node"].to_numpy(),
                    union_components(np.arange(len(cell)), left, right),
                )

    partitioned = cells.repartition(
        parallelism(cells.sparkSession), "cell"
    ).sortWithinPartitions("cell", "node")
    return partitioned.mapInArrow(search_partition, "node bigint, parent bigint")
