"""Grammar-compressed storage for a corpus's token ids, with random access to any range.

The corpus is a single stream of ids ordered by ``doc_id``. It is split into shards at document boundaries, and
each shard is compressed independently by :mod:`~holdfast.llm.grammar`. The result is stored in two Parquet tables:

``shards``
    ``first_doc_id``, ``last_doc_id``, ``n_tokens``; ``doc_ids`` and ``doc_lengths`` as little-endian 64-bit
    integers; and ``alphabet``, ``rules``, ``rule_lengths`` and ``sequence``, each as a one-byte header with the
    integer width, followed by the unsigned little-endian values.
``index``
    ``first_doc_id``, and the ``start`` and ``stop`` offsets of that shard in the stream.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit

from holdfast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    slice_by_bytes,
    unpack_binary_array,
)
from holdfast.llm.documents import deduplicate_texts
from holdfast.llm.grammar import Grammar, compress
from holdfast.llm.tokenizing import ID, SLICE_BYTES, FileTokenizer
from holdfast.operators.ordering import sum_before
from holdfast.operators.skew import is_broadcastable
from holdfast.sources.outputs import Output
from holdfast.sources.storage import write_table

SHARD_TOKENS = 1 << 18
_SHARD_SCHEMA = (
    "first_doc_id bigint, last_doc_id bigint, n_tokens bigint, doc_ids binary, doc_lengths binary, "
    + ", ".join(f"{field} binary" for field in Grammar._fields)
)
_INDEX_SCHEMA = "first_doc_id bigint, start bigint, stop bigint"
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


class TokenFiles:
    """Versioned token files at ``path``. Writes publish a new version; reads use the latest complete one."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._output = Output(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer: FileTokenizer,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Write each document's token ids followed by ``end_id``, in shards of about ``shard_tokens`` tokens.

        A null or empty text produces only the end id, and an oversized text produces an oversized shard. Rows with a
        null ``doc_id`` are dropped, and duplicate ids keep the lexicographically greatest text. Other columns are
        ignored, and empty input produces files with no documents.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc_ids, texts in slice_by_bytes(batch.columns, SLICE_BYTES):
                    packed_ids = binary_array(*tokenizer.encode_array(texts, end_id))
                    shards = slice_by_bytes(
                        [doc_ids, packed_ids], shard_tokens * ID.itemsize
                    )
                    yield pa.RecordBatch.from_pylist(
                        [_build_shard(*columns) for columns in shards]
                    )

        sorted_docs = (
            deduplicate_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        with self._output.publish() as version_dir:
            written_shards = write_table(
                sorted_docs.mapInArrow(build_shards, _SHARD_SCHEMA),
                f"{version_dir}/shards",
            )
            with_offsets = sum_before(
                written_shards, [], ["first_doc_id"], col("n_tokens"), "start"
            )
            with_offsets.selectExpr(
                "first_doc_id", "start", "start + n_tokens AS stop"
            ).write.parquet(f"{version_dir}/index")

    def documents(
        self, min_doc_id: int = _LOWEST, max_doc_id: int = _HIGHEST
    ) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for an inclusive id range, decompressing only those documents."""

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _read(batches):
                doc_ids = np.frombuffer(shard["doc_ids"], "<i8")
                low = np.searchsorted(doc_ids, min_doc_id)
                high = np.searchsorted(doc_ids, max_doc_id, side="right")
                offsets = lengths_to_offsets(
                    np.frombuffer(shard["doc_lengths"], "<i8")
                )[low : max(low, high) + 1]
                ids = binary_array(
                    grammar.expand(offsets[0], offsets[-1]).astype(ID),
                    offsets - offsets[0],
                )
                columns = [
                    doc_ids[low:high],
                    shard["start"] + offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

        shards, index = self._tables()
        matching_shards = shards.where(
            (col("last_doc_id") >= min_doc_id) & (col("first_doc_id") <= max_doc_id)
        )
        return _join_shard_index(matching_shards, index).mapInArrow(
            decompress, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at stream offsets ``[start, stop)``, as one ``start, ids`` row per shard."""

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _read(batches):
                low = max(start, shard["start"])
                high = min(stop, shard["stop"])
                ids = grammar.expand(low - shard["start"], high - shard["start"])
                yield pa.record_batch(
                    {"start": [low], "ids": [ids.astype(ID).tobytes()]}
                )

        shards, index = self._tables()
        index = index.where(greatest("start", lit(start)) < least("stop", lit(stop)))
        # Filter on an id range so the predicate is pushed down to the scan and other files are skipped.
        min_doc_id, max_doc_id = index.agg(
            F.min("first_doc_id"), F.max("first_doc_id")
        ).first()
        matching_shards = shards.where(
            col("first_doc_id").between(min_doc_id, max_doc_id)
        )
        return _join_shard_index(matching_shards, index).mapInArrow(
            decompress, "start bigint, ids binary"
        )

    def _tables(self) -> tuple[DataFrame, DataFrame]:
        version_dir = self._output.current()
        reader = self._spark.read
        return reader.schema(_SHARD_SCHEMA).parquet(
            f"{version_dir}/shards"
        ), reader.schema(_INDEX_SCHEMA).parquet(f"{version_dir}/index")


def _join_shard_index(shards: DataFrame, index: DataFrame) -> DataFrame:
    return shards.join(
        broadcast(index) if is_broadcastable(index) else index.hint("shuffle_hash"),
        "first_doc_id",
    )


def _build_shard(doc_ids: pa.Array, packed_ids: pa.Array) -> dict:
    data, offsets = unpack_binary_array(packed_ids)
    ids, doc_ids = data.view(ID), doc_ids.to_numpy()
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_tokens": len(ids),
        "doc_ids": doc_ids.astype("<i8").tobytes(),
        "doc_lengths": (np.diff(offsets) // ID.itemsize).astype("<i8").tobytes(),
        **{
            field: _encode_min_width(values)
            for field, values in compress(ids)._asdict().items()
        },
    }


def _encode_min_width(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch[row : row + 1].to_pylist()
            yield shard, Grammar(
                *(
                    np.frombuffer(shard[name][1:], f"<u{shard[name][0]}")
                    for name in Grammar._fields
                )
            )
