"""Exact counts of all frequent phrases, using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is hash-partitioned into a few shards, which are scanned round-robin, one per step, for phrases of all
lengths at once. Single words are counted from the first step. A longer phrase is counted from the step after both
its prefix and its suffix (each one word shorter) have reached the threshold, even if their own counts are still
incomplete. Each counter stops after covering every shard once, and scanning ends when the last counter stops.

The counters are stored in a distributed table keyed by phrase text. A scan only needs the step in which each
phrase reached the threshold. This is broadcast as one byte per hash slot, so its size is fixed. Hash collisions
start some counters early or unnecessarily, which adds work but does not affect the counts.

Texts are split into segments at line breaks and at ``. , ; : ! ?``, and segments into words at spaces and tabs,
with ASCII letters lowercased. Texts of any length are processed in chunks of bounded size.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64

from holdfast.errors import require_columns
from holdfast.llm.arrays import (
    binary_array,
    splitmix64,
    unpack_binary_array,
    sliding_uint64_view,
)
from holdfast.llm.words import TextChunk, iter_text_chunks
from holdfast.sources.storage import (
    materialize_steps,
    make_rolling_materializer,
    scratch_path,
    write_table,
)

MIN_COUNT = 100
MAX_WORDS = 5
# More shards start counters sooner, but every active counter is materialized and re-aggregated at each step.
SHARDS = 2
SLOT_BITS = 24
UNKNOWN_LANGUAGE = "und"

_STOPS = b".,;:!?\n\v\f\r"
_SEPARATORS = b" \t" + _STOPS
_STOP = ord("\n")
_FOLDED = bytes.maketrans(
    ascii_uppercase.encode() + _STOPS,
    ascii_lowercase.encode() + bytes([_STOP]) * len(_STOPS),
)
_STRETCH_BYTES = 2 << 20
_NOT_YET = 255
_MIXER = np.uint64(0x9E3779B97F4A7C15)
# Most counters are for rare phrases and are never parsed, so a single composite key is cheapest. It consists of the
# first step as one character, the language, a line feed, and each word preceded by a space.
_WORDS = r"substring_index(key, '\n', -1)"
_IN_KEY = {
    "lang": f"substr(key, 2, length(key) - length({_WORDS}) - 2)",
    "phrase": f"substr({_WORDS}, 2)",
    "n_words": f"length({_WORDS}) - length(replace({_WORDS}, ' '))",
    "first_step": "ascii(key)",
}


def frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    shards: int = SHARDS,
    slot_bits: int = SLOT_BITS,
) -> DataFrame:
    """Return ``lang, phrase, n_words, count, first_step`` for phrases seen at least ``min_count`` times in a language.

    A phrase is up to ``max_words`` consecutive words of a segment, joined by spaces; overlapping occurrences count.
    The empty phrase holds the total word count. ``first_step`` is the step in which the phrase's counter started. It
    is the only column that depends on ``shards`` and on ``slot_bits`` (log2 of the broadcast size in bytes).

    A null text is treated as empty and a null language as ``und``. Duplicate rows are counted, and other columns
    are ignored. Empty input gives an empty result.
    """
    if (
        min(min_count, max_words, shards, slot_bits) < 1
        or shards * max_words > _NOT_YET
    ):
        raise ValueError(
            f"all settings must be positive, and shards times max_words at most {_NOT_YET}"
        )
    spark = docs.sparkSession
    sharded = require_columns(docs, ["lang", "text"], "the documents").select(
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        col("text").cast("string").alias("text"),
        pmod(xxhash64("text"), lit(shards)).cast("string").alias("shard"),
    )

    def count_phrases() -> DataFrame:
        corpus = write_table(sharded, scratch_path(spark, "shards"), "shard")
        materialize = make_rolling_materializer(spark)
        frequent_since = np.full(1 << slot_bits, _NOT_YET, np.uint8)
        is_frequent = col("count") >= min_count
        key_fields = {name: F.expr(expr) for name, expr in _IN_KEY.items()}
        last_step = key_fields["first_step"] + shards - 1
        step = 0
        last_start = 0
        counters = None
        while step < last_start + shards:
            broadcast = spark.sparkContext.broadcast(frequent_since)
            counts = _scan(
                corpus.where(col("shard") == str(step % shards)),
                broadcast,
                step,
                shards,
                max_words,
            )
            totals = (
                (counts.union(counters) if step else counts)
                .groupBy("key")
                .agg(F.sum("count").alias("count"))
            )
            counters = materialize(totals.where(is_frequent | (last_step > step)))
            broadcast.destroy()
            frequent = counters.where(is_frequent).withColumns(key_fields)
            extensible = frequent.where(
                (last_step >= step) & col("n_words").between(1, max_words - 1)
            )
            step, last_start = step + 1, max(
                last_start, _record_first_step(frequent_since, extensible, step) + 1
            )
        return frequent.select("lang", "phrase", "n_words", "count", "first_step")

    return materialize_steps(spark, count_phrases)


class _HashedWords:
    """The lowercased words of a chunk, each with a hash and a flag for whether the next word is in the same segment."""

    def __init__(self, chunk: TextChunk, language_hashes: np.ndarray):
        data, starts, ends = (
            np.frombuffer(chunk.data.tobytes().translate(_FOLDED), np.uint8),
            *chunk[1:3],
        )
        self._words_and_gaps = binary_array(
            data, np.append(np.column_stack([starts, ends]), len(data))
        )
        in_same_segment = np.diff(chunk.rows, prepend=-1, append=-1) == 0
        in_same_segment[np.searchsorted(starts, np.flatnonzero(data == _STOP))] = False
        self.continued = in_same_segment[1:]

        # The hash only selects a slot, so a word's length and its first and last eight bytes are enough.
        uint64_view = sliding_uint64_view(data)
        sizes = (ends - starts).astype(np.uint64)
        hashes = uint64_view[starts] << 64 - 8 * np.minimum(sizes, 8)
        long_words = np.flatnonzero(sizes > 8)
        hashes[long_words] += splitmix64(uint64_view[ends[long_words] - 8]) * (
            2 * sizes[long_words] + 1
        )
        self.hashes = splitmix64(hashes + language_hashes.view(np.uint64)[chunk.rows])

    def keys(self, prefixes: pa.Array, starts: np.ndarray, n_words: int) -> pa.Array:
        words = [
            self._words_and_gaps.take(2 * (starts + position))
            for position in range(n_words)
        ]
        return pc.binary_join_element_wise(prefixes, *words, b" ")


def _extend_phrase_hashes(
    phrase_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    return phrase_hashes * _MIXER + word_hashes


def _slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes >> 65 - n_slots.bit_length()).view(np.int64)


def _iter_tracked_phrases(
    words: _HashedWords, n_chunk_words: int, frequent_since: np.ndarray, max_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each phrase length from 1, yield each tracked phrase's first word index and its counter's first step.

    Only a tracked phrase can have reached the threshold, so each length builds on the previous one.
    If a colliding phrase marked its slot earlier, a phrase is treated as frequent from its own first step.
    """
    starts = np.arange(len(words.hashes))
    hashes = words.hashes
    first_steps = np.zeros(len(starts), np.uint8)
    for length in range(1, max_words + 1):
        n_in_chunk = np.searchsorted(starts, n_chunk_words)
        yield starts[:n_in_chunk], first_steps[:n_in_chunk]
        if length < max_words:
            frequent_at = np.maximum(
                frequent_since[_slots(hashes, len(frequent_since))], first_steps
            )
            ready_at = np.maximum(frequent_at[:-1], frequent_at[1:])
            extensible = np.flatnonzero(
                (ready_at != _NOT_YET)
                & (np.diff(starts) == 1)
                & words.continued[starts[:-1]]
            )
            starts = starts[extensible]
            first_steps = ready_at[extensible] + 1
            hashes = _extend_phrase_hashes(
                hashes[extensible], words.hashes[starts + length]
            )


def _scan(
    shard: DataFrame, frequent_since: Broadcast, step: int, shards: int, max_words: int
) -> DataFrame:
    """Return a shard's partial counts for the counters active in this step, pre-aggregated per chunk on the worker."""

    def count_chunk(
        chunk: TextChunk, languages: pa.Array, language_hashes: np.ndarray
    ) -> Iterator[pa.StructArray]:
        words = _HashedWords(chunk, language_hashes)
        language_indices = languages.indices.to_numpy()
        prefixes = [
            f"{chr(first_step)}{lang}\n"
            for lang in languages.dictionary.to_pylist()
            for first_step in range(step + 1)
        ]
        prefixes = pa.array(prefixes, pa.binary())
        for length, (starts, first_steps) in enumerate(
            _iter_tracked_phrases(
                words, chunk.n_words, frequent_since.value, max_words
            ),
            1,
        ):
            active = np.flatnonzero(
                (step - shards < first_steps) & (first_steps <= step)
            )
            active_prefixes = prefixes.take(
                language_indices[chunk.rows[starts[active]]] * (step + 1)
                + first_steps[active]
            )
            yield pc.value_counts(words.keys(active_prefixes, starts[active], length))
            if length == 1:
                yield pc.value_counts(active_prefixes)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, languages, hashes in (batch.columns for batch in batches):
            languages = languages.dictionary_encode()
            for chunk in iter_text_chunks(
                *unpack_binary_array(texts), _SEPARATORS, _STRETCH_BYTES, max_words - 1
            ):
                for counts in filter(
                    len, count_chunk(chunk, languages, hashes.to_numpy())
                ):
                    yield pa.record_batch(counts.flatten(), ["key", "count"])
            pa.default_memory_pool().release_unused()

    partial_counts = shard.select("text", "lang", xxhash64("lang")).mapInArrow(
        scan_batches, "key binary, count bigint"
    )
    return partial_counts.withColumn("key", col("key").cast("string"))


def _record_first_step(
    frequent_since: np.ndarray, phrases: DataFrame, step: int
) -> int:
    """Record ``step`` in the phrases' unset slots, and return the latest step in which one reached the threshold.

    The slots are collected to the driver as the 64-bit words of a bitmap, which bounds their size.
    """
    n_slots = len(frequent_since)

    @arrow_udf("bigint")
    def hash_to_slot(texts: pa.Array, language_hashes: pa.Array) -> pa.Array:
        hashes = np.zeros(len(texts), np.uint64)
        for chunk in iter_text_chunks(
            *unpack_binary_array(texts), _SEPARATORS, _STRETCH_BYTES, 0
        ):
            words = _HashedWords(chunk, language_hashes.to_numpy())
            rows = chunk.rows
            positions = np.arange(len(rows)) - np.searchsorted(rows, rows)
            for mask in (positions == position for position in np.unique(positions)):
                hashes[rows[mask]] = _extend_phrase_hashes(
                    hashes[rows[mask]], words.hashes[mask]
                )
        return pa.array(_slots(hashes, n_slots))

    slots = phrases.select(
        hash_to_slot("phrase", xxhash64("lang")).alias("slot"), "first_step"
    )
    agg_exprs = [F.expr("bit_or(shiftleft(1L, int(slot % 64)))"), F.max("first_step")]
    bitmap = slots.groupBy(F.expr("slot div 64")).agg(*agg_exprs).toArrow()
    bitmap_indices, bits, first_steps = (column.to_numpy() for column in bitmap)
    set_bits = np.flatnonzero(
        np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
    )
    marked_slots = bitmap_indices[set_bits // 64] * 64 + set_bits % 64
    frequent_since[marked_slots] = np.minimum(frequent_since[marked_slots], step)
    return int(
        np.concatenate([frequent_since[marked_slots], first_steps]).max(initial=-1)
    )
