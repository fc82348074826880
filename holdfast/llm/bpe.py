"""Byte-level BPE encoding and decoding, using a segment tree to select merges.

Each word starts as a sequence of bytes. Each leaf of its tree represents a pair of adjacent symbols and stores
``rank * width + position``; each internal node stores the minimum of its children. The root therefore identifies
the leftmost pair with the lowest rank. Merging that pair updates three leaves, and only their ancestors
are recomputed. A word of n bytes takes O(n log n) time in the worst case and up to about 150 n bytes
of memory. Texts of any length are encoded a few words at a time.
"""

import json
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from holdfast.errors import InputError
from holdfast.llm.arrays import (
    apply_sliced,
    binary_array,
    lengths_to_offsets,
    struct_array,
    unpack_binary_array,
)
from holdfast.llm.tokenizing import CHAR_TO_BYTE, EXPRESSION_BYTES, ID, FileTokenizer

# Sentinel that pads both ends of a word and replaces any symbol merged into its left neighbour.
GAP = -1
_MAX_BATCHED_WIDTH = 256
_LEAVES_PER_BATCH = 1 << 17


class MergeTable:
    """BPE merge rules ``(left id, right id, merged id)`` in rank order."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.never = len(merges)
        self.merged = np.array([merged for _, _, merged in merges], np.int64)
        self.rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = np.array([*sorted(self.rank_of), np.iinfo(np.int64).max])
        self._ranks = np.array(
            [self.rank_of.get(pair, self.never) for pair in self._pairs.tolist()]
        )

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Apply the merges to each word of ``symbols`` in place. Short words are batched, with one tree per row."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        widths = 1 << np.ceil(np.log2(lengths + 2)).astype(np.int64)
        for word_index in np.flatnonzero(widths > _MAX_BATCHED_WIDTH):
            word_symbols = symbols[offsets[word_index] : offsets[word_index + 1]]
            word_symbols[:] = self._merge_long_word(
                word_symbols, int(widths[word_index])
            )
        for width in np.unique(widths[widths <= _MAX_BATCHED_WIDTH]).tolist():
            word_indices = np.flatnonzero(widths == width)
            columns = np.arange(width) - 1
            for batch in np.array_split(
                word_indices, 1 + len(word_indices) * width // _LEAVES_PER_BATCH
            ):
                mask = (columns >= 0) & (columns < lengths[batch, None])
                positions = (starts[batch, None] + columns)[mask]
                rows = np.full(mask.shape, GAP)
                rows[mask] = symbols[positions]
                symbols[positions] = self._merge_rows(rows)[mask]

    def _merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        num_rows, width = symbols.shape
        rows = np.arange(num_rows)
        columns = np.arange(width)
        prev_pos = np.tile(columns - 1, (num_rows, 1))
        next_pos = np.tile((columns + 1) % width, (num_rows, 1))

        def compute_leaves(row: np.ndarray, pos: np.ndarray) -> np.ndarray:
            pairs = symbols[row, pos] << 32 | symbols[row, next_pos[row, pos]]
            indices = np.searchsorted(self._pairs, pairs)
            return (
                np.where(
                    self._pairs[indices] == pairs, self._ranks[indices], self.never
                )
                * width
                + pos
            )

        tree = np.empty((num_rows, 2 * width), np.int64)
        tree[:, width:] = compute_leaves(rows[:, None], columns)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        while len(rows := rows[tree[rows, 1] < self.never * width]):
            rank, left = np.divmod(tree[rows, 1], width)
            right = next_pos[rows, left]
            symbols[rows, left], symbols[rows, right] = self.merged[rank], GAP
            next_pos[rows, left] = next_pos[rows, right]
            prev_pos[rows, next_pos[rows, left]] = left
            row, pos = np.tile(rows, 3), np.concatenate(
                [prev_pos[rows, left], left, right]
            )
            node = width + pos
            tree[row, node] = compute_leaves(row, pos)
            while (node := node >> 1)[0]:
                tree[row, node] = np.minimum(
                    tree[row, 2 * node], tree[row, 2 * node + 1]
                )
        return symbols

    def _merge_long_word(self, word: np.ndarray, width: int) -> array:
        """Run the :meth:`_merge_rows` algorithm on a single word, where plain arrays are much faster than NumPy."""
        symbols = array(
            "i",
            np.pad(
                word.astype(np.intc), (1, width - len(word)), constant_values=GAP
            ).tobytes(),
        )
        prev_pos = array("i", range(-1, width))
        next_pos = array("i", range(1, width + 1))

        def compute_leaf(pos: int) -> int:
            return (
                self.rank_of.get(
                    symbols[pos] << 32 | symbols[next_pos[pos]], self.never
                )
                * width
                + pos
            )

        tree = array("q", [0]) * width
        tree.extend(map(compute_leaf, range(width)))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self.never * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.merged[rank]), GAP
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (prev_pos[left], right, left):
                node, value = width + pos, compute_leaf(pos)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return symbols[1 : len(word) + 1]


class _Vocabulary:
    """Lookup tables that each worker builds from the tokenizer file."""

    def __init__(self, text: str):
        config = json.loads(text)
        vocab = config["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        options = {
            name: config["pre_tokenizer"].get(name, True)
            for name in ("add_prefix_space", "use_regex")
        }
        self.split_words = ByteLevel(**options).pre_tokenize_str

        bytes_to_id = {
            _chars_to_bytes(token).tobytes(): token_id
            for token, token_id in vocab.items()
        }
        self.byte_ids = np.array([bytes_to_id[bytes([byte])] for byte in range(256)])
        id_to_bytes = {token_id: token for token, token_id in bytes_to_id.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        # Include an extra empty entry for out-of-vocabulary ids.
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )


class BytePairCodec(FileTokenizer):
    """Byte-level BPE encoder and decoder that matches the output of the ``tokenizers`` library.

    Only pre-tokenization is delegated to that library, so that both classify the same characters as letters.
    Text matching an added token is encoded as that token. Null text yields no ids. Decoding skips unknown
    ids, keeps special tokens, returns an empty string for null, and replaces invalid UTF-8 with U+FFFD.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_byte_level = (
            model.get("type") == "BPE"
            and (config["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        )
        if (
            not is_byte_level
            or config["normalizer"]
            or any(map(model.get, unsupported_options))
        ):
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.size = 1 + max([*model["vocab"].values(), *self.added_tokens.values()])

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of packed token ids to text."""

        def decode_batch(packed: pa.Array) -> pa.Array:
            data, offsets = unpack_binary_array(packed)
            return self.decode_array(data.view(ID), offsets // ID.itemsize)

        return apply_sliced(decode_batch, "string", EXPRESSION_BYTES, ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of packed ``ids`` and their ``decoded`` text, using one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = self.encode_array(texts)
            return struct_array(
                ids=binary_array(*encoded), decoded=self.decode_array(*encoded)
            )

        return apply_sliced(
            encode_and_decode,
            "struct<ids binary, decoded string>",
            EXPRESSION_BYTES,
            text,
        )

    def decode_array(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the ids between each pair of consecutive ``offsets`` to a string. Runs inside a Spark task."""
        token_bytes = self._per_worker("vocabulary", _Vocabulary).spellings
        data, token_offsets = unpack_binary_array(
            token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
        )
        raw = binary_array(data, token_offsets[offsets])
        return pa.array(
            [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> np.ndarray:
        vocabulary = self._per_worker("vocabulary", _Vocabulary)
        words, chunk_starts, added_ids = [], [], {}
        for chunk in chunks:
            chunk_starts.append(len(words))
            for index, part in enumerate(vocabulary.split_added(chunk)):
                if index % 2:
                    # Use a single-symbol placeholder for an added token; its id is filled in below.
                    added_ids[len(words)] = vocabulary.added[part]
                    words.append("?")
                else:
                    words += [word for word, _ in vocabulary.split_words(part)]
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols = vocabulary.byte_ids[_chars_to_bytes("".join(words))]
        symbols[word_offsets[list(added_ids)]] = list(added_ids.values())
        vocabulary.merges.apply(symbols, word_offsets)
        token_mask = symbols != GAP
        chunk_offsets = lengths_to_offsets(token_mask)[
            word_offsets[[*chunk_starts, len(words)]]
        ]
        return binary_array(symbols[token_mask].astype(ID), chunk_offsets).to_numpy(
            zero_copy_only=False
        )


def _chars_to_bytes(chars: str) -> np.ndarray:
    return CHAR_TO_BYTE[np.frombuffer(chars.encode("utf-16-le"), "<u2")]
