"""Partition a corpus into small buckets so that identical byte windows always share a bucket.

Each window has a content-defined *anchor* (a minimizer): its leftmost fixed-length substring with the smallest
hash. Adjacent windows usually share an anchor, and together they form a *fragment*. The fragment's *lead* is
the anchor's offset within it, and its *bucket* is the anchor's hash. Identical windows therefore have the same
bucket and anchor offset. A fragment in a singleton bucket has no duplicates, which prunes most of a corpus
before any text is shuffled.

In periodic text, nearly every window has its own anchor. A chain of fragments that each duplicate a nearby earlier
one in the same text can therefore be collapsed to its first fragment plus a *reach*: the number of bytes the rest add.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct, xxhash64

from holdfast.llm.arrays import (
    concat_ranges,
    run_offsets,
    splitmix64,
    slice_by_bytes,
    unpack_binary_array,
    sliding_uint64_view,
)
from holdfast.operators.skew import is_broadcastable, join_skewed
from holdfast.sources.storage import materialize, materialize_steps

_MAX_LEADS = 64
_SPLIT_WAYS = 8
_SLICE_BYTES = 1 << 17
_BLOCK_BYTES = 1 << 14
# Reach, lead and window count are bit-packed into one column because the locations table is the largest.
_REACH_SHIFT, _LEAD_SHIFT = 14, 8
_PLACE = ["doc_id", "start"]


def find_shared_fragments(
    texts: DataFrame, window_size: int, max_bucket_size: int, chained: bool
) -> DataFrame:
    """Return fragments that may contain a duplicate window: ``bucket, lead, fragment, doc_id, start, reach``.

    ``texts`` must have ``doc_id`` and binary ``data`` columns. Buckets with more than ``max_bucket_size`` distinct
    fragments are split by lead range, down to single windows if necessary. If ``chained`` is false, chains are
    not collapsed and every reach is 0.
    """
    n_leads = min(_MAX_LEADS, 1 << max(1, 2 * window_size // 3).bit_length() - 1)

    def fetch_candidates() -> DataFrame:
        return _with_fragment_bytes(
            materialize(
                _drop_singleton_buckets(
                    _locate_fragments(texts, window_size, n_leads, chained)
                )
            ),
            texts,
            window_size,
        )

    fragments = materialize_steps(texts.sparkSession, fetch_candidates)
    while n_leads > 1:
        fragment_counts = fragments.groupBy(
            "bucket", xxhash64("lead", "fragment")
        ).count()
        bucket_sizes = fragment_counts.groupBy("bucket").agg(
            count("*").alias("versions"), F.sum("count").alias("size")
        )
        large_buckets = materialize(
            bucket_sizes.where(col("versions") > max_bucket_size).drop("versions")
        )
        if large_buckets.isEmpty():
            break
        n_leads = max(1, n_leads // _SPLIT_WAYS)
        fragments = _split_large_buckets(
            join_skewed(fragments, large_buckets, ["bucket"], "size", _PLACE, "left"),
            window_size,
            n_leads,
        )
        # With a broadcast join, recomputing the split on each read is cheaper than materializing all fragments again.
        fragments = (
            fragments if is_broadcastable(large_buckets) else materialize(fragments)
        )
    return fragments


def _locate_fragments(
    texts: DataFrame, window_size: int, n_leads: int, chained: bool
) -> DataFrame:
    """Return each fragment's bucket and location, without its bytes."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = unpack_binary_array(batch["data"])
            for start, stop in pairwise(_batch_offsets(offsets)):
                chunk = data[start : stop + window_size - 1]
                if len(chunk) < window_size:
                    continue
                first_row, last_row = (
                    np.searchsorted(offsets, [start, stop - 1], side="right") - 1
                )
                ends = offsets[first_row + 1 : last_row + 2] - start
                row, position, lead, n_windows, bucket = _split_by_anchor(
                    chunk, ends, window_size, n_leads
                )
                shape = lead << _LEAD_SHIFT | n_windows
                if chained:
                    heads, reach = _find_chain_heads(
                        chunk,
                        row,
                        position,
                        n_windows + window_size - 1,
                        bucket + shape.astype(np.uint64),
                    )
                    row = row[heads]
                    position = position[heads]
                    bucket = bucket[heads]
                    shape = reach << _REACH_SHIFT | shape[heads]
                int_columns = [
                    (start + position - offsets[first_row + row]).astype(np.int32),
                    shape.astype(np.int32),
                ]
                columns = [
                    bucket.view(np.int64),
                    batch["doc_id"].take(first_row + row),
                    *int_columns,
                ]
                yield pa.record_batch(columns, ["bucket", "doc_id", "start", "shape"])

    return texts.mapInArrow(
        locate, "bucket bigint, doc_id bigint, start int, shape int"
    )


def _batch_offsets(text_offsets: np.ndarray) -> np.ndarray:
    """Return batch boundaries such that each batch covers several short texts or part of a long one."""
    n_splits = (np.diff(text_offsets) - 1).clip(0) // _SLICE_BYTES
    split_offsets = (
        np.repeat(text_offsets[:-1], n_splits)
        + concat_ranges(1, n_splits) * _SLICE_BYTES
    )
    return np.union1d(
        text_offsets[run_offsets(text_offsets[:-1] // _SLICE_BYTES)], split_offsets
    )


def _split_by_anchor(
    data: np.ndarray, ends: np.ndarray, window_size: int, n_leads: int
) -> list[np.ndarray]:
    """Return each fragment's text index (into ``ends``), offset in ``data``, lead, window count and bucket."""
    anchors = _find_anchors(data, window_size, n_leads)
    start = np.union1d(run_offsets(anchors), ends[ends < len(anchors)])
    start, stop = start[:-1], start[1:]
    row = np.searchsorted(ends, start, side="right")
    n_windows = np.minimum(stop, ends[row] - window_size + 1) - start
    row, start, n_windows = (
        column[n_windows > 0] for column in (row, start, n_windows)
    )
    anchor_start = anchors[start].astype(np.int64)
    return [
        row,
        start,
        anchor_start - start,
        n_windows,
        _hash_spans(data, anchor_start, window_size - n_leads + 1),
    ]


def _find_chain_heads(
    data: np.ndarray,
    row: np.ndarray,
    first: np.ndarray,
    length: np.ndarray,
    kind: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and reach of each fragment that does not continue a chain. Equal fragments share a ``kind``."""
    order = np.argsort(kind, kind="stable")
    candidates = np.flatnonzero(
        (kind[order[1:]] == kind[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    )
    earlier = order[candidates]
    later = order[candidates + 1]
    words = sliding_uint64_view(data)
    equal = length[earlier] == length[later]
    for offset in range(0, length[later].max(initial=0), 8):
        word_offset = np.minimum(offset, length[later] - 1)
        unused_bits = (8 * (word_offset + 8 - length[later]).clip(0)).astype(np.uint64)
        equal &= (
            words[first[earlier] + word_offset] ^ words[first[later] + word_offset]
        ) << unused_bits == 0
    is_duplicate = np.zeros(len(row) + 1, bool)
    is_duplicate[later[equal]] = True
    bounds = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
    return bounds[:-1], (first + length)[bounds[1:] - 1] - (first + length)[bounds[:-1]]


def _find_anchors(data: np.ndarray, window_size: int, n_leads: int) -> np.ndarray:
    """Return each window's anchor position. Both the hashes and their sliding minimum are computed by doubling."""
    hashes = data.astype(np.uint32)
    span = 1
    factor = 0x9E3779B1
    while 2 * span <= window_size - n_leads + 1:
        hashes = hashes[:-span] * np.uint32(factor) + hashes[span:]
        span, factor = 2 * span, factor**2 % (1 << 32)
    keys = (hashes * np.uint32(0x85EBCA6B)).astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    for level in range(n_leads.bit_length() - 1):
        keys = np.minimum(keys[: -(1 << level)], keys[1 << level :])
    return keys[: len(data) - window_size + 1].astype(np.uint32)


def _hash_spans(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = splitmix64(
            hashes + (words[starts + offset] << 8 * max(0, offset + 8 - length))
        )
    return hashes


def _drop_singleton_buckets(locations: DataFrame) -> DataFrame:
    shared_buckets = materialize(locations.groupBy("bucket").count().where("count > 1"))
    return join_skewed(
        locations, shared_buckets, ["bucket"], "count", _PLACE, "left_semi"
    )


def _with_fragment_bytes(
    locations: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Fetch each fragment's bytes from its text. Long texts are split into blocks to bound the location arrays."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, blocks, *list_columns in slice_by_bytes(
                batch.columns, 4 * _SLICE_BYTES
            ):
                row = list_columns[0].value_parent_indices().to_numpy()
                bucket, start, shape = (
                    column.flatten().to_numpy() for column in list_columns
                )
                data, offsets = unpack_binary_array(blocks)
                raw, position = data.tobytes(), offsets[row] + start % _BLOCK_BYTES
                spans = zip(
                    position.tolist(),
                    (position + shape % (1 << _LEAD_SHIFT) + window_size - 1).tolist(),
                )
                fragments = pa.array(
                    [raw[begin:end] for begin, end in spans], pa.binary()
                )
                lead = (shape >> _LEAD_SHIFT) % _MAX_LEADS
                reach = shape >> _REACH_SHIFT
                columns = [bucket, lead, fragments, doc_ids.take(row), start, reach]
                yield pa.record_batch(
                    columns, ["bucket", "lead", "fragment", "doc_id", "start", "reach"]
                )

    block = expr(f"start div {_BLOCK_BYTES}").alias("block")
    locations_by_block = locations.groupBy("doc_id", block).agg(
        collect_list(struct("bucket", "start", "shape")).alias("at")
    )
    data_expr = f"substring(data, block * {_BLOCK_BYTES} + 1, {_BLOCK_BYTES + window_size + _MAX_LEADS}) AS data"
    joined = texts.join(locations_by_block.hint("shuffle_hash"), "doc_id")
    return joined.selectExpr(
        "doc_id", data_expr, "at.bucket", "at.start", "at.shape"
    ).mapInArrow(
        fetch,
        "bucket bigint, lead int, fragment binary, doc_id bigint, start int, reach int",
    )


def _split_large_buckets(
    fragments: DataFrame, window_size: int, n_leads: int
) -> DataFrame:
    """Split fragments with a non-null bucket ``size`` wherever their windows' leads cross a multiple of ``n_leads``.

    The new bucket is the hash of the bytes shared by all windows in that lead range. This substring is
    longer than the anchor, so it subdivides the old bucket while keeping identical windows together.
    """
    min_lead_expr = (
        f"(lead - length(fragment) + {window_size}) div {n_leads} * {n_leads}"
    )
    exploded = fragments.selectExpr(
        "*",
        f"explode_outer(if(size > 0, sequence({min_lead_expr}, lead, {n_leads}), NULL)) AS low",
    )
    shared_bytes_expr = (
        f"substring(fragment, lead - low + 1, {window_size - n_leads + 1})"
    )
    return exploded.selectExpr(
        "*", f"int(least(lead, low + {n_leads - 1})) AS high"
    ).selectExpr(
        f"if(low IS NULL, bucket, xxhash64({shared_bytes_expr}, low)) AS bucket",
        "high AS lead",
        f"if(low IS NULL, fragment, substring(fragment, lead - high + 1, high - low + {window_size})) AS fragment",
        "doc_id",
        "start + lead - high AS start",
        "reach",
    )
