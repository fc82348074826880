"""Per-worker cache of the encodings of short byte strings, with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import (
    binary_array,
    splitmix64,
    unpack_binary_array,
    sliding_uint64_view,
)

# A chunk of up to 23 bytes is packed into its key: three 64-bit words, with the length in the last one's low byte.
_MAX_BYTES = 23
_MASKS = np.array(
    [
        [(1 << 8 * min(8, max(0, n - offset))) - 1 for n in range(25)]
        for offset in (0, 8, 16)
    ],
    np.uint64,
)
_VALUE_BYTES = 32
_CHUNKS_PER_STEP = 1 << 16
_UNKNOWN = 0


class ChunkCache:
    """Array-backed hash table with linear probing. It is cleared once it reaches ``capacity`` chunks."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._bits = (4 * capacity - 1).bit_length()
        self._keys = np.zeros((3, capacity), np.uint64)
        self._values = np.zeros(capacity * _VALUE_BYTES, np.uint8)
        self._bounds = np.zeros(capacity + 1, np.int32)
        self._forget()

    def recall(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the encoded bytes of each chunk of ``data``, calling ``encode`` on cache misses."""
        results = [pa.array([], pa.binary())]
        for start in range(0, len(offsets) - 1, _CHUNKS_PER_STEP):
            step_offsets = offsets[start : start + _CHUNKS_PER_STEP + 1]
            results.append(
                self._recall_step(
                    data[step_offsets[0] : step_offsets[-1]],
                    step_offsets - step_offsets[0],
                    encode,
                )
            )
        return pa.concat_arrays(results)

    def _recall_step(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        lengths = np.minimum(np.diff(offsets), _MAX_BYTES + 1)
        words = sliding_uint64_view(data)
        keys = np.zeros((3, len(lengths)), np.uint64)
        keys[0] = words[offsets[:-1]] & _MASKS[0].take(lengths)
        for word in (1, 2):
            longer = np.flatnonzero(lengths > 8 * word)
            keys[word, longer] = words[offsets[longer] + 8 * word] & _MASKS[word].take(
                lengths[longer]
            )
        keys[2] = keys[2] << 8 | lengths.view(np.uint64)

        entries = self._find(keys)
        misses = np.flatnonzero(entries == _UNKNOWN)
        if not len(misses):
            return self._stored().take(entries)
        uncached = binary_array(data, offsets).take(misses).dictionary_encode()
        dict_indices = uncached.indices.to_numpy()
        next_entry = self._count
        values = encode(uncached.dictionary)
        entries[misses] = next_entry + dict_indices
        if not self._append(values):
            result = pa.concat_arrays([self._stored(), values]).take(entries)
            self._forget()
            return result

        chunk_indices = np.empty(len(values), np.int64)
        chunk_indices[dict_indices] = misses
        cacheable = np.flatnonzero(lengths[chunk_indices] <= _MAX_BYTES)
        self._insert(keys[:, chunk_indices[cacheable]], next_entry + cacheable)
        return self._stored().take(entries)

    def _stored(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._values)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers)

    def _append(self, values: pa.Array) -> bool:
        """Append ``values`` as new entries, or return False if they do not fit."""
        data, offsets = unpack_binary_array(values)
        used_bytes = int(self._bounds[self._count])
        new_count = self._count + len(values)
        if new_count > self._capacity or used_bytes + len(data) > len(self._values):
            return False
        self._values[used_bytes : used_bytes + len(data)] = data
        self._bounds[self._count : new_count + 1] = used_bytes + offsets
        self._count = new_count
        return True

    def _forget(self) -> None:
        self._table, self._count = np.zeros(1 << self._bits, np.int32), _UNKNOWN + 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = splitmix64(keys[0] ^ splitmix64(keys[1] + keys[2]))
        return (hashes >> 64 - self._bits).view(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        entries = probed = self._table.take(slots).astype(np.int64)
        pending = np.arange(len(slots))
        while len(pending):
            mismatched = (self._keys.take(probed, axis=1) != keys).any(axis=0)
            collided = np.flatnonzero(mismatched & (probed != _UNKNOWN))
            pending = pending[collided]
            keys = keys[:, collided]
            slots = (slots[collided] + 1) % len(self._table)
            entries[pending] = probed = self._table.take(slots)
        return entries

    def _insert(self, keys: np.ndarray, entries: np.ndarray) -> None:
        self._keys[:, entries], slots = keys, self._slots(keys)
        while len(entries):
            is_free = self._table[slots] == _UNKNOWN
            self._table[slots[is_free]] = entries[is_free]
            collided = self._table[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._table)
