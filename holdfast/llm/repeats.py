"""Exact substring deduplication: find and remove repeated passages in a corpus using suffix arrays.

A single suffix array would be many times the size of the corpus. Instead, :mod:`~holdfast.llm.fragments`
partitions the text so that identical passages share a bucket, duplicate fragments are counted rather than
shuffled, and each task builds an enhanced suffix array over a few buckets at a time. Repeats are therefore
maximal only within a fragment: a long passage yields a chain of overlapping groups, each with all of its
occurrences. The chain covers the passage exactly, and :func:`find_repeat_groups` merges it into one group.

Texts are processed as UTF-8 bytes, null text is treated as empty, and matches never cross documents. Rows with
a null ``doc_id`` are dropped, and duplicate ids keep the greatest text. Empty input produces empty output. Texts
of any length are searched in bounded chunks; removing spans needs about four times the text's size in memory.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.arrays import (
    apply_sliced,
    lengths_to_offsets,
    unpack_binary_array,
    rebatch_by_key,
)
from holdfast.llm.documents import deduplicate_by_key, deduplicate_texts
from holdfast.llm.fragments import find_shared_fragments
from holdfast.llm.suffix_array import maximal_repeats, sort_suffixes
from holdfast.operators.skew import join_skewed
from holdfast.sources.storage import materialize, materialize_steps

MIN_LENGTH = 100
MAX_BUCKET = 256
_FRAGMENTS_PER_ARRAY = 2048
_SLICE_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 20
_VERSION = "xxhash64(lead, fragment) AS version"
_KEY = ["bucket", "version"]
_GROUP = ["first_doc_id", "first_start", "length"]


class _RepeatMembers(NamedTuple):
    """The positions of each repeat within the distinct fragments, along with the repeat's first occurrence."""

    fragment: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    first_doc_id: np.ndarray
    first_start: np.ndarray
    is_first: np.ndarray


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return one row per repeat occurrence: ``first_doc_id, first_start, length, n_occurrences, doc_id, start``.

    The first three columns identify the group by its earliest occurrence. Groups that are adjacent in all their
    occurrences are merged, so a passage is reported whole and is split only where more texts share part of it.
    ``max_bucket`` limits the number of distinct fragments that are sorted together.
    """

    def build_groups() -> DataFrame:
        fragments = _candidate_fragments(
            deduplicate_texts(docs), min_length, max_bucket, chained=False
        )
        occurrences = materialize(_find_all_occurrences(fragments, min_length))
        passages = materialize(_merge_group_chains(occurrences, min_length))
        return join_skewed(
            occurrences, passages, _GROUP, "n_occurrences", ["doc_id", "start"]
        ).selectExpr(
            "first_doc_id",
            "first_start",
            "end - first_start AS length",
            "n_occurrences",
            "doc_id",
            "start",
        )

    return materialize_steps(docs.sparkSession, build_groups)


def remove_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document; occurrences may
    overlap. Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start``, ``end``), and the ``kept`` bytes.
    """
    texts = deduplicate_texts(docs)
    df = _with_duplicate_spans(
        texts.selectExpr("doc_id", "CAST(text AS binary) AS data"),
        texts,
        min_length,
        max_bucket,
    )
    n_bytes = F.length("data").cast("bigint").alias("n_bytes")
    return df.select(
        "doc_id",
        n_bytes,
        "spans",
        _remove_spans(col("data"), as_text=False).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return ``docs`` with all columns, replacing ``text`` with what :func:`remove_repeated_spans` keeps.

    Partially removed multi-byte characters are dropped entirely. A text may become empty; null text stays null.
    """
    docs = deduplicate_by_key(docs)
    df = docs.select(col("doc_id").cast("bigint"), struct("*").alias("doc"))
    df = _with_duplicate_spans(
        df, docs.selectExpr("CAST(doc_id AS bigint)", "text"), min_length, max_bucket
    )
    cleaned = when(
        col("doc.text").isNotNull(),
        _remove_spans(col("doc.text").cast("binary"), as_text=True),
    )
    return df.select(
        [
            (cleaned if name == "text" else col("doc")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _candidate_fragments(
    texts: DataFrame, min_length: int, max_bucket: int, chained: bool
) -> DataFrame:
    if min_length < 1:
        raise ValueError("min_length must be positive")
    binary_docs = texts.selectExpr("doc_id", "CAST(text AS binary) AS data")
    return find_shared_fragments(binary_docs, min_length, max_bucket, chained)


def _scan(
    fragments: DataFrame,
    min_length: int,
    report: Callable[[pa.RecordBatch, _RepeatMembers], dict],
    schema: str,
) -> DataFrame:
    """Find the maximal repeats in each batch of distinct fragments and build the output columns with ``report``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", _FRAGMENTS_PER_ARRAY):
            bucket, _, lead, copies, doc_id, start = (
                column.to_numpy() for column in batch.columns[1:]
            )
            suffixes = sort_suffixes(
                *unpack_binary_array(batch["fragment"]), bucket, lead, min_length
            )
            matches, sizes, lengths = maximal_repeats(suffixes, copies)
            group = np.repeat(np.arange(len(sizes)), sizes)
            match_doc_ids = doc_id[matches.fragment]
            match_starts = start[matches.fragment] + matches.offset
            first_idx = np.lexsort([match_starts, match_doc_ids, group])[
                lengths_to_offsets(sizes)[:-1]
            ][group]
            earliest = (
                match_doc_ids[first_idx],
                match_starts[first_idx],
                first_idx == np.arange(len(first_idx)),
            )
            yield pa.record_batch(
                report(
                    batch,
                    _RepeatMembers(
                        matches.fragment, matches.offset, lengths[group], *earliest
                    ),
                )
            )

    distinct = fragments.groupBy("bucket", "lead", "fragment").agg(
        count("*").alias("copies"), F.min(struct("doc_id", "start")).alias("earliest")
    )
    partitioned = distinct.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.selectExpr(
        "fragment", "bucket", _VERSION, "lead", "copies", "earliest.*"
    ).mapInArrow(scan_partition, schema)


def _find_all_occurrences(fragments: DataFrame, min_length: int) -> DataFrame:
    """Return the position of every occurrence of each repeat group, across all copies of its fragments."""

    def build_member_columns(batch: pa.RecordBatch, members: _RepeatMembers) -> dict:
        fragment_columns = {
            name: batch[name].take(members.fragment) for name in [*_KEY, "copies"]
        }
        return fragment_columns | {
            name: getattr(members, name) for name in ["offset", *_GROUP]
        }

    schema = ", ".join(
        f"{name} bigint" for name in [*_KEY, "copies", "offset", *_GROUP]
    )
    members = materialize(_scan(fragments, min_length, build_member_columns, schema))
    positions = fragments.selectExpr("bucket", _VERSION, "doc_id", "start")
    occurrences = join_skewed(positions, members, _KEY, "copies", ["doc_id", "start"])
    return occurrences.selectExpr(*_GROUP, "doc_id", "start + offset AS start")


def _merge_group_chains(occurrences: DataFrame, min_length: int) -> DataFrame:
    """Merge groups that have the same occurrence layout and adjacent windows.

    Returns the first group of each chain with the chain's ``end``.
    """
    layout = bit_xor(xxhash64("doc_id", col("start") - col("first_start"))).alias(
        "layout"
    )
    groups = occurrences.groupBy(*_GROUP).agg(count("*").alias("n_occurrences"), layout)
    chain_keys = ["first_doc_id", "n_occurrences", "layout"]
    windows = groups.selectExpr(
        "*", "first_start AS start", f"first_start + length - {min_length - 1} AS end"
    )
    chains = _with_span_group(windows, chain_keys).groupBy(*chain_keys, "run")
    merged = chains.agg(
        F.min(struct(*_GROUP)).alias("head"),
        F.max(expr("first_start + length")).alias("end"),
    )
    return merged.select("head.*", "n_occurrences", "end")


def _with_duplicate_spans(
    df: DataFrame, texts: DataFrame, min_length: int, max_bucket: int
) -> DataFrame:
    def build_spans() -> DataFrame:
        return _merge_spans(
            _find_duplicate_spans(
                _candidate_fragments(texts, min_length, max_bucket, chained=True),
                min_length,
            )
        )

    spans = materialize_steps(df.sparkSession, build_spans)
    return df.join(spans.hint("shuffle_hash"), "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _find_duplicate_spans(fragments: DataFrame, min_length: int) -> DataFrame:
    """Return the spans covered by all but the earliest occurrence of each repeat.

    All repeats in a fragment contain its anchor, so their union is a single span. In a fragment's earliest copy,
    the span covers the repeats that first occur elsewhere. In every other copy it covers the whole fragment plus
    its ``reach``. Scan results therefore only need to be matched to the earliest copies, partitioned by document
    ``block``, regardless of the number of copies.
    """

    def compute_span_bounds(batch: pa.RecordBatch, members: _RepeatMembers) -> dict:
        is_duplicate = ~members.is_first
        low = np.full(len(batch), np.iinfo(np.int64).max)
        high = np.zeros(len(batch), np.int64)
        np.minimum.at(low, members.fragment[is_duplicate], members.offset[is_duplicate])
        np.maximum.at(
            high,
            members.fragment[is_duplicate],
            (members.offset + members.length)[is_duplicate],
        )
        return {
            "doc_id": batch["doc_id"],
            "start": batch["start"],
            "low": low,
            "high": high,
        }

    earliest_bounds = _scan(
        fragments,
        min_length,
        compute_span_bounds,
        "doc_id bigint, start int, low bigint, high bigint",
    )
    full_bounds = fragments.selectExpr(
        "doc_id", "start", "0L AS low", "bigint(length(fragment) + reach) AS high"
    )
    all_bounds = full_bounds.union(earliest_bounds).withColumn(
        "block", expr(f"start div {_BLOCK_BYTES}")
    )
    by_position = all_bounds.repartition("doc_id", "block").groupBy(
        "doc_id", "block", "start"
    )
    spans = by_position.agg(
        F.max("low").alias("low"), F.min("high").alias("high")
    ).where("low < high")
    return spans.selectExpr(
        "doc_id", "block", "start + low AS start", "start + high AS end"
    )


def _with_span_group(spans: DataFrame, by: list[str]) -> DataFrame:
    """Assign the same ``run`` id to overlapping or adjacent spans within each group (gaps and islands)."""
    window = Window.partitionBy(*by).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gaps = spans.withColumn("after_gap", col("start") > prev_max_end)
    return gaps.withColumn(
        "run",
        count_if("after_gap").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, first per block and then per document, into a sorted list."""
    for group_keys in (["doc_id", "block"], ["doc_id"]):
        runs = _with_span_group(spans, group_keys).groupBy(*group_keys, "run")
        spans = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("doc_id").agg(
        array_sort(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(data: Column, as_text: bool) -> Column:
    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        retained = [
            [
                text[begin:stop]
                for begin, stop in zip([0, *span_ends], [*span_starts, None])
            ]
            for text, span_starts, span_ends in zip(
                texts.fill_null(b"").to_pylist(), starts.to_pylist(), ends.to_pylist()
            )
        ]
        if as_text:
            return pa.array(
                [
                    "".join(part.decode(errors="ignore") for part in parts)
                    for parts in retained
                ],
                pa.string(),
            )
        return pa.array(map(b"".join, retained), pa.binary())

    return apply_sliced(
        remove_from_batch,
        "string" if as_text else "binary",
        _SLICE_BYTES,
        data,
        "spans.start",
        "spans.end",
    )
