"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from holdfast.errors import InputError, require_columns
from holdfast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from holdfast.llm.patterns import Plan, plan_sequences
from holdfast.llm.tokenizing import SLICE_BYTES, FileTokenizer
from holdfast.operators.ordering import row_offset
from holdfast.sources.storage import materialize

CAPACITY = 2048


def split_into_pieces(
    docs: DataFrame, tokenizer: FileTokenizer, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces: ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` are split; all their pieces are full except possibly the first. A null or
    empty text yields one piece containing only ``end_id``. Rows with a null or duplicate id are kept.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in slice_by_bytes(batch.columns, SLICE_BYTES):
                ids, doc_offsets = tokenizer.encode_array(texts, end_id)
                doc_lengths = np.diff(doc_offsets)
                piece_counts = -(-doc_lengths // capacity)
                row = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece = concat_ranges(0, piece_counts)
                start = np.maximum(
                    0, doc_lengths[row] - (piece_counts[row] - piece) * capacity
                )
                offsets = np.append(doc_offsets[row] + start, len(ids))
                columns = [
                    doc_ids.take(row),
                    piece.astype(np.int32),
                    start,
                    np.diff(offsets),
                    binary_array(ids, offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )

    texts = require_columns(docs, ["doc_id", "text"], "the documents").selectExpr(
        "CAST(doc_id AS bigint)", "text"
    )
    return texts.mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack the pieces, assigning each a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Only the histogram of ``length`` is collected. :func:`~holdfast.llm.patterns.plan_sequences` uses it to fit a
    count for each pattern of lengths, and the n-th piece of a given length takes the n-th slot of that length.
    Slots are computed from the lengths alone, so ids and other columns are materialized once and shuffled once.

    Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows each
    get a slot, and the result is independent of row order. A null, zero or oversized length raises ``InputError``.
    Empty input gives an empty result.
    """
    pieces = materialize(
        require_columns(pieces, ["length"], "the pieces").drop("sequence_id", "offset")
    )
    histogram = np.zeros(capacity + 1, np.int64)
    file_metadata = pieces.metadataColumn("_metadata")
    keyed = pieces.select(
        struct(file_metadata["file_name"], file_metadata["row_index"]).alias("row"),
        struct("*").alias("piece"),
        "length",
        when(col("length").between(1, capacity), col("length").cast("int"))
        .otherwise(0)
        .alias("size"),
        xxhash64(
            *[f"`{name}`" for name, dtype in pieces.dtypes if "map<" not in dtype]
        ).alias("order"),
    )
    for size, count in keyed.groupBy("size").count().collect():
        histogram[size] = count
    if histogram[0]:
        raise InputError(
            f"{histogram[0]} piece(s) have no length between 1 and {capacity}"
        )

    slot = _lookup_by_size(lengths_to_offsets(histogram).tolist()) + col("rank")
    sequence_id = _sequence_id_for_slot(
        pieces.sparkSession, plan_sequences(histogram), slot
    )
    assigned = _rank_within_size(keyed.drop("piece"), histogram).withColumn(
        "sequence_id", sequence_id
    )
    offset = row_offset("length", ["sequence_id"], [desc("size"), "rank"])
    positions = assigned.select("row", "sequence_id", offset.alias("offset"))
    return keyed.join(positions.hint("shuffle_hash"), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``lengths`` for attention masking."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (packed.groupBy("sequence_id").agg(parts)).select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _rank_within_size(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the n pieces of each size, salted into about sqrt(n) buckets to limit window partitions to about sqrt(n) rows."""
    df = df.withColumn(
        "lane",
        pmod(
            "order", _lookup_by_size([1 + isqrt(count) for count in histogram.tolist()])
        ),
    )
    bucket_offsets = (
        df.groupBy("size", "lane")
        .count()
        .select("size", "lane", row_offset("count", ["size"], ["lane"]))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("size", "lane").orderBy("order", "row"))
        - 1
    )
    joined = df.join(
        bucket_offsets.toDF("size", "lane", "before").hint("shuffle_hash"),
        ["size", "lane"],
    )
    return joined.select(
        "row", "length", "size", (col("before") + rank_in_bucket).alias("rank")
    )


def _lookup_by_size(values: list[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")[
        col("size")
    ]


def _sequence_id_for_slot(spark: SparkSession, plan: Plan, slot: Column) -> Column:
    """Return the id of the sequence containing ``slot``, where the plan's slots are numbered in order of size."""
    runs, sequence_id = [], 0
    for pattern, repeats in plan:
        runs += [
            (size, sequence_id, pattern.count(size), repeats) for size in set(pattern)
        ]
        sequence_id += repeats
    _, first_ids, slot_counts, repeats = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    runs_broadcast = spark.sparkContext.broadcast(
        (lengths_to_offsets(slot_counts * repeats), first_ids, slot_counts)
    )

    @arrow_udf("bigint")
    def lookup_sequence_id(slots: pa.Array) -> pa.Array:
        run_starts, first_sequence_ids, slots_per_sequence = runs_broadcast.value
        run = np.searchsorted(run_starts, slots.to_numpy(), side="right") - 1
        return pa.array(
            first_sequence_ids[run]
            + (slots.to_numpy() - run_starts[run]) // slots_per_sequence[run]
        )

    return lookup_sequence_id(slot)
