"""Token ids for whole corpora, from a ``tokenizer.json`` file.

Most words of a corpus are repeats. Texts are therefore cut into chunks at places where the tokenizer
is certain to start a new word, each distinct chunk is encoded once, and the ids are gathered in Arrow.
The result is that of encoding each text whole.

Ids travel as one binary value per text, little-endian unsigned 32-bit integers. Spark can cut, hash and
shuffle that without touching single ids; :func:`id_array` turns it into an array.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import batched, compress
from pathlib import Path
from string import ascii_letters
from typing import Any

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, SparkSession
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import CharDelimiterSplit

from holdfast.errors import InputError
from holdfast.llm.arrays import (
    apply_sliced,
    binary_array,
    lengths_to_offsets,
    unpack_binary_array,
)
from holdfast.llm.chunk_memory import ChunkCache

ID = np.dtype("<u4")
SLICE_BYTES = 4 << 20
# Expressions can be chained, in which case each one uses its own Python worker.
EXPRESSION_BYTES = 1 << 20
MAX_FILE_BYTES = 128 << 20
# At most 150 MB per worker.
_MAX_REMEMBERED_CHUNKS = 1 << 21
_WORDS_PER_TEXT = 100
_TEXTS_PER_CALL = 64

# A byte-level vocabulary maps printable bytes to themselves, and the other 68, in ascending order, to U+0100 onward.
_PRINTABLE = np.isin(
    np.arange(256), [*range(33, 127), *range(161, 173), *range(174, 256)]
)
_BYTE_TO_CHAR = np.where(
    _PRINTABLE, np.arange(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")
CHAR_TO_BYTE = np.array([*range(256), *np.flatnonzero(~_PRINTABLE)], np.uint8)

# Latin, Cyrillic and Chinese characters that are unchanged by NFC and whose lowercase form is context-independent.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ一-龥]+")
_SEPARATOR = "|"

# Byte class flags. _SOLID marks bytes that cannot start whitespace or an added token.
_SOLID, _LETTER, _STOP = 1, 2, 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[
    [*range(0x21, 0x3C), *range(0x3D, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
] = _SOLID
_BYTE_CLASSES[list(ascii_letters.encode())] |= _LETTER
_BYTE_CLASSES[list(b".,;:!?")] |= _STOP

# Pre-tokenizer pattern used by tokenizers that mark word ends and drop whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CHUNK_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class FileTokenizer:
    """Encodes text with the ``tokenizers`` library, without adding special tokens, truncating or padding.

    The file is read on the driver and broadcast, so executors need no local copy. Null texts are treated as empty.
    If chunking is not known to be safe for the tokenizer, texts are encoded in full instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise InputError(f"{path} is too large for a tokenizer file")
        definition = Path(path).read_text(encoding="utf-8")
        self._chunked = _supports_chunking(json.loads(definition))
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, text: Column | str) -> Column:
        """Return the packed token ids of each text."""
        return apply_sliced(
            lambda texts: binary_array(*self.encode_array(texts)),
            "binary",
            EXPRESSION_BYTES,
            text,
        )

    def encode_array(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts inside a task, appending ``end_id`` to each if given. Return flat ids and per-text offsets."""
        data, offsets = unpack_binary_array(texts)
        boundaries = (
            _find_chunk_boundaries(data, offsets)
            if self._chunked
            else np.unique(offsets)
        )
        cache = self._per_worker("memory", lambda _: ChunkCache(_MAX_REMEMBERED_CHUNKS))
        packed_ids, chunk_offsets = unpack_binary_array(
            cache.recall(data, boundaries, self._encode_new)
        )
        ids = packed_ids.view(ID)
        offsets = chunk_offsets[np.searchsorted(boundaries, offsets)] // ID.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _per_worker(self, key: str, factory: Callable[[str], Any]) -> Any:
        """Return ``factory(definition)``, cached in the broadcast value, which a worker retains across tasks."""
        worker_state = self._shared.value
        if key not in worker_state:
            worker_state[key] = factory(worker_state["definition"])
        return worker_state[key]

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        return pa.array(self._encode_chunks(texts), pa.binary())

    def _encode_chunks(self, chunks: list[str]) -> np.ndarray:
        """Return the packed token ids of each chunk."""
        tokenizer = self._per_worker("library", _WorkerTokenizer)
        is_plain_word = (
            np.fromiter(
                map(bool, map(_PLAIN_WORD.fullmatch, chunks)), bool, len(chunks)
            )
            & self._chunked
        )
        packed_ids = np.empty(len(chunks), object)
        packed_ids[is_plain_word] = tokenizer.encode_words(
            list(compress(chunks, is_plain_word))
        )
        packed_ids[~is_plain_word] = tokenizer.encode_each(
            list(compress(chunks, ~is_plain_word))
        )
        return packed_ids


class _WorkerTokenizer:
    """A worker-local tokenizer, plus a minimal one that shares its model but skips normalization and pattern matching."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare = tokenizers.Tokenizer(model := self._tokenizer.model)
        self._bare.pre_tokenizer = CharDelimiterSplit(_SEPARATOR)

        # Token length equals input bytes covered, unless the model uses fallback tokens or a subword prefix.
        unsupported_options = (
            "unk_token",
            "byte_fallback",
            "continuing_subword_prefix",
        )
        self._measurable = isinstance(model, BPE) and not any(
            getattr(model, name) for name in unsupported_options
        )
        suffix = getattr(model, "end_of_word_suffix", None) or ""
        vocabulary = self._bare.get_vocab()
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._n_bytes[list(vocabulary.values())] = [
            len(token.removesuffix(suffix)) for token in vocabulary
        ]

    def encode_each(self, texts: list[str]) -> np.ndarray:
        return binary_array(*_encode(self._tokenizer, texts)).to_numpy(
            zero_copy_only=False
        )

    def encode_words(self, words: list[str]) -> np.ndarray:
        """Encode plain words like :meth:`encode_each`, but several times faster.

        Words are mapped to the byte-level alphabet and encoded together, then the tokens are split by byte offset.
        """
        if not (words and self._measurable):
            return self.encode_each(words)
        data = np.frombuffer(self._prepared(_SEPARATOR.join(words)).encode(), np.uint8)
        byte_level_words = (
            _BYTE_TO_CHAR[data].tobytes().decode("utf-16-le").split(_SEPARATOR)
        )
        ids, _ = _encode(
            self._bare,
            list(map(_SEPARATOR.join, batched(byte_level_words, _WORDS_PER_TEXT))),
        )
        token_offsets = lengths_to_offsets(self._n_bytes[ids])
        word_offsets = lengths_to_offsets(list(map(len, byte_level_words)))
        if token_offsets[-1] < word_offsets[-1]:
            # The model dropped an out-of-vocabulary byte, so fall back to the slow path.
            return self.encode_each(words)
        return binary_array(ids, np.searchsorted(token_offsets, word_offsets)).to_numpy(
            zero_copy_only=False
        )

    def _prepared(self, words: str) -> str:
        """Lowercase and remove spaces as needed, the only changes a chunk-safe tokenizer makes to plain words."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None and normalizer.normalize_str("A") == "a":
            words = words.lower()
        return words if pre_tokenizer.pre_tokenize_str(" ") else words.replace(" ", "")


def _encode(
    tokenizer: tokenizers.Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), [0]
    for batch in batched(texts, _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
    return np.array(ids, ID), np.array(offsets)


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed token ids to ``array<int>``; null becomes an empty array."""

    def to_list_array(packed_ids: pa.Array) -> pa.Array:
        data, offsets = unpack_binary_array(packed_ids)
        return pa.ListArray.from_arrays(offsets // ID.itemsize, data.view("<i4"))

    return apply_sliced(to_list_array, "array<int>", EXPRESSION_BYTES, ids)


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets: at text boundaries, a space before a word, punctuation after one, and after a single newline."""
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_content = ((byte_classes & _SOLID) > 0) & ~is_boundary[:-1]
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_content[1:]
    is_boundary[1:-1] |= ((byte_classes[:-1] & _LETTER) > 0) & (
        (byte_classes[1:] & _STOP) > 0
    )
    is_boundary[2:-1] |= is_content[:-2] & (data[1:-1] == ord("\n")) & is_content[2:]
    return np.flatnonzero(is_boundary)


def _supports_chunking(definition: dict) -> bool:
    """Return whether encoding a text chunk by chunk is known to give the same ids as encoding it in full."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            definition[component].get(sequence_key, [definition[component]])
            if definition.get(component)
            else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_supported = not normalizers
        case [
            {"behavior": "Removed", "invert": True} as split,
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            is_supported = split["pattern"] == {"Regex": _WORD_END_PATTERN}
            is_supported &= all(step in _CHUNK_SAFE_NORMALIZERS for step in normalizers)
        case _:
            is_supported = False
    added_tokens_are_safe = all(
        re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
        and not any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        for token in definition.get("added_tokens", [])
    )
    return (
        is_supported
        and added_tokens_are_safe
        and not definition["model"].get("dropout")
    )
