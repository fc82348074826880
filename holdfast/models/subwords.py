"""Byte-level BPE under the ``tokenizer.json`` that is saved with each checkpoint.

A text is cut before every space and line feed, and each piece is merged on its own. The ids start with the
begin token. Nothing is normalized or unknown, and text that spells a special token is ordinary text.
"""

import json
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, size

from holdfast.errors import InputError, require_columns, require_empty
from holdfast.models.by_run import MAX_BROADCAST_BYTES, CheckpointTable
from holdfast.models.vocabularies import Tokenizers

BEGIN_OF_TEXT_ID = 2

# A vocabulary spells printable bytes as themselves, and the other 68, in rising order, from U+0100 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_CHAR = {byte: 0x100 + place for place, byte in enumerate(_UNPRINTABLE)}
_CHAR_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_CHAR.items()}
_PIECE = re.compile(r"[ \n][^ \n]*|[^ \n]+")
_PIECE_CACHE_SIZE = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 64
_POSITION_BITS = 32
_DELETED = -1


class SubwordTokenizer:
    """One tokenizer file, within a task. Short pieces recur, and are merged once.

    A piece of n bytes takes time in proportion to n log n, and about 60 n bytes while it is merged.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self._tokens = {
            index: token
            for token, index in self.ids.items()
            if index > BEGIN_OF_TEXT_ID
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = [
            (self.ids[left], self.ids[right], self.ids[left + right])
            for left, right in pairs
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }
        self._byte_ids = [
            self.ids[chr(_BYTE_TO_CHAR.get(byte, byte))] for byte in range(256)
        ]
        self._remembered = lru_cache(_PIECE_CACHE_SIZE)(self._merge_short)

    def encode(self, text: str | None) -> list[int]:
        remembered = self._remembered
        pieces = _PIECE.findall(text or "")
        merged = [
            (
                remembered(piece)
                if len(piece) <= _MAX_CACHED_PIECE_LENGTH
                else self._merge(piece)
            )
            for piece in pieces
        ]
        return [BEGIN_OF_TEXT_ID, *chain.from_iterable(merged)]

    def decode(self, ids: list[int]) -> str:
        """The text without special tokens. Bytes that are no UTF-8 become U+FFFD."""
        letters = "".join(self._tokens.get(index, "") for index in ids)
        return (
            letters.translate(_CHAR_TO_BYTE).encode("latin-1").decode(errors="replace")
        )

    def _merge_short(self, piece: str) -> list[int]:
        """:meth:`_merge` for a few tokens, whose earliest pair is found faster in a plain list than by a heap."""
        rank_of = self._ranks.get
        unlisted = len(self._merges)
        tokens = [_DELETED, *map(self._byte_ids.__getitem__, piece.encode()), _DELETED]
        ranks = [rank_of(pair, unlisted) for pair in pairwise(tokens)]
        while (rank := min(ranks)) < unlisted:
            at = ranks.index(rank)
            joined = self._merges[rank][2]
            del tokens[at + 1], ranks[at]
            tokens[at] = joined
            ranks[at - 1] = rank_of((tokens[at - 1], joined), unlisted)
            ranks[at] = rank_of((joined, tokens[at + 1]), unlisted)
        return tokens[1:-1]

    def _merge(self, piece: str) -> list[int]:
        """The tokens form a linked list, and a heap holds each listed pair as its rank packed with its place.

        So the least entry is the earliest pair, leftmost on ties. One whose tokens have changed since is passed over.
        """
        ranks = self._ranks
        tokens = array(
            "i", [_DELETED, *map(self._byte_ids.__getitem__, piece.encode()), _DELETED]
        )
        before = array("i", range(-1, len(tokens) - 1))
        after = array("i", range(1, len(tokens) + 1))
        heapify(
            heap := [
                ranks[pair] << _POSITION_BITS | at
                for at, pair in enumerate(pairwise(tokens))
                if pair in ranks
            ]
        )
        while heap:
            rank, at = divmod(heappop(heap), 1 << _POSITION_BITS)
            (left, right, joined), second = self._merges[rank], after[at]
            if tokens[at] == left and tokens[second] == right:
                tokens[at], tokens[second] = joined, _DELETED
                after[at], before[after[second]] = after[second], at
                for first in (before[at], at):
                    if (pair := (tokens[first], tokens[after[first]])) in ranks:
                        heappush(heap, ranks[pair] << _POSITION_BITS | first)
        return [token for token in tokens if token != _DELETED]


class SubwordTokenizers(Tokenizers):
    """The tokenizers in a ``(run, tokenizer_json)`` table, for any job that takes those of several runs."""

    def __init__(
        self, files: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._table = CheckpointTable(
            validate_tokenizer_files(files), _load, max_broadcast_bytes
        )
        self.runs = self._table.runs

    def encode(self, texts: DataFrame, run: str, max_length: int | None) -> DataFrame:
        def encode_texts(subwords: SubwordTokenizer, batch: pa.Array) -> pa.Array:
            return pa.array(
                map(subwords.encode, batch.to_pylist()), pa.list_(pa.int64())
            )

        encoded = self._table.apply(texts, run, encode_texts, ["text"], "array<bigint>")
        ids = col("_result")
        kept = ids if max_length is None else F.slice(ids, 1, max_length)
        return encoded.withColumns(
            {"n_tokens": size(ids).cast("bigint"), "input_ids": kept}
        ).drop("text", "_result")


def validate_tokenizer_files(files: DataFrame) -> DataFrame:
    """Return the tokenizer files, or raise if one would cut or normalize its texts in another way."""
    require_columns(files, ["run", "tokenizer_json"], "tokenizer files")
    cut = get_json_object(
        "tokenizer_json", "$.pre_tokenizer.pretokenizers[0].pattern.Regex"
    )
    other = (
        ~cut.eqNullSafe(r"[ \n]")
        | get_json_object("tokenizer_json", "$.normalizer.type").isNotNull()
    )
    require_empty(
        files.where(other).select("run"),
        InputError,
        "tokenizers of an unsupported kind",
    )
    return files.select("run", "tokenizer_json")


def _load(parts: pa.Table) -> SubwordTokenizer:
    return SubwordTokenizer(parts["tokenizer_json"][0].as_py())
