from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.arrays import (
    sort_and_group_keys,
    slice_by_bytes,
    unpack_binary_array,
    rebatch_by_key,
)
from holdfast.llm.documents import deduplicate_by_key
from tests.llm.corpora import documents
from tests.support import physical_plan, rows


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5), st.integers(1, 5))
def test_rebatch_splits_at_first_key_boundary_after_min_rows(
    keys, batch_size, min_rows
):
    batches = [
        pa.record_batch({"key": list(chunk)}) for chunk in batched(keys, batch_size)
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(rebatched, []) == keys
    assert all(
        left[-1] != right[0] and len(left) >= min_rows
        for left, right in zip(rebatched, rebatched[1:])
    )
    assert all(batch.index(batch[-1]) < min_rows for batch in rebatched)


@given(st.lists(st.none() | st.binary(max_size=20)))
def test_slice_by_bytes_bounds_slice_size_and_preserves_data(values):
    slices = [
        unpack_binary_array(chunk)
        for (chunk,) in slice_by_bytes([pa.array(values, pa.binary())], 16)
    ]
    assert b"".join(data.tobytes() for data, _ in slices) == b"".join(
        filter(None, values)
    )
    assert sum(len(offsets) - 1 for _, offsets in slices) == len(values)
    assert all(offsets[-2] < 16 for _, offsets in slices)


@given(st.lists(st.integers(0, 3) | st.sampled_from([2**59, 2**60 - 1, 2**63 - 1])))
def test_sort_and_group_is_stable_for_small_and_large_keys(keys):
    order, offsets = sort_and_group_keys(np.array(keys, np.int64))
    expected = [
        [i for i, key in enumerate(keys) if key == group_key]
        for group_key in sorted(set(keys))
    ]
    assert [order[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_deduplicate_keeps_one_row_per_id(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (3, None)],
    )
    deduplicated = deduplicate_by_key(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [(1, "b"), (2, "c"), (3, None)]


def test_deduplicate_avoids_shuffle_when_ids_are_unique(spark):
    assert "Exchange" not in physical_plan(
        deduplicate_by_key(spark.range(5).selectExpr("id AS doc_id", "'' AS text"))
    )
