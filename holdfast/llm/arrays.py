"""Helpers for processing Arrow columns as flat NumPy arrays in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def unpack_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array. Nulls are treated as empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows are the bytes of ``values`` between consecutive element ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of non-negative 64-bit ``keys`` and the group offsets in sorted order.

    If a key and its index fit in one int64, they are packed and sorted together, which is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, run_offsets(keys[order])
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    offsets = run_offsets(packed >> index_bits)
    packed &= (1 << index_bits) - 1
    return packed, offsets


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position of ``data`` as a little-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def row_bytes(array: pa.Array) -> np.ndarray:
    """Estimate the size of each row in bytes."""
    if pa.types.is_list(array.type):
        lengths = pc.list_value_length(array).fill_null(0).to_numpy()
        return np.diff(
            lengths_to_offsets(row_bytes(array.flatten()))[lengths_to_offsets(lengths)]
        )
    if pa.types.is_primitive(array.type):
        return np.broadcast_to(4, len(array))
    return pc.binary_length(array).fill_null(0).to_numpy()


def slice_by_bytes(
    columns: Iterable[pa.Array], max_bytes: int
) -> Iterator[list[pa.Array]]:
    """Split aligned columns into slices that are each smaller than ``max_bytes``, excluding their last row."""
    columns = list(columns)
    byte_offsets = lengths_to_offsets(sum(map(row_bytes, columns)))[:-1]
    for start, end in pairwise(run_offsets(byte_offsets // max_bytes)):
        yield [column[start:end] for column in columns]


def apply_sliced(
    func: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int,
    *columns: Column | str,
) -> Column:
    """Apply ``func`` to size-bounded slices of ``columns`` so its memory use is independent of Spark's batch size."""

    def process_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for args in slice_by_bytes(
                batch if isinstance(batch, tuple) else [batch], max_bytes
            ):
                yield func(*args)
                pa.default_memory_pool().release_unused()

    return arrow_udf(process_slices, return_type)(*columns)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key``, ending each batch at a group boundary once it has ``min_rows``."""
    buffer, buffered_rows, prev_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = run_offsets(keys)[int(keys[0] == prev_key) : -1]
        offset, prev_key = 0, keys[-1]
        while (
            index := np.searchsorted(group_starts, offset + min_rows - buffered_rows)
        ) < len(group_starts):
            yield pa.concat_batches([*buffer, batch[offset : group_starts[index]]])
            buffer = []
            buffered_rows = 0
            offset = group_starts[index]
        buffer.append(batch[offset:])
        buffered_rows += len(batch) - offset
    if buffer:
        yield pa.concat_batches(buffer)
