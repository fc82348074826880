"""Skew-resistant window operations for groups of any size.

``Window.partitionBy(group)`` sends a whole group to one task, and one run or folder can hold a third
of a table. These operators split each group into bounded blocks of consecutive rows, process the
blocks in parallel, and combine them using one summary row per block. If a group has very many
blocks, as with hashed keys, the summary rows are processed recursively.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from holdfast.operators.skew import is_broadcastable
from holdfast.sources.storage import materialize

# Limits each window to 2^14 distinct keys or summary rows, regardless of key distribution.
_BLOCK_SHIFT = 14


class _Aggregator(NamedTuple):
    """An associative operation, defined by an aggregate over rows and a merge of two partial results."""

    aggregate: Callable[[str], Column]
    merge: Callable[[str, Column], Column]


_SUM = _Aggregator(F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))
_MAX = _Aggregator(F.max, greatest)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_col``; tied rows must be identical.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), version_col).alias("_row")
    )
    return latest.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], sort: bool = False
) -> DataFrame:
    """Add ``row_no``, the zero-based row number within each group.

    The last column of ``order_by`` must be a non-null integer that is unique in the group. Any columns
    before it must have low cardinality, like a length or a flag. With ``sort``, the output is also
    sorted in that order, reusing the shuffle that numbering requires.
    """
    numbered = _aggregate_preceding(
        df, group_by, order_by, lit(1), "row_no", _SUM, by_range=sort
    )
    return numbered.sortWithinPartitions(*group_by, "row_no") if sort else numbered


def sum_before(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in the group. See :func:`number_rows` for ``order_by``."""
    return _aggregate_preceding(df, group_by, order_by, value, output_col, _SUM)


def max_before(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows in the group, or null if there is none.

    With a struct that starts with the ordering key this acts as ``lag``; if that struct is null on
    some rows, it acts as an as-of join. See :func:`number_rows` for ``order_by``.
    """
    return _aggregate_preceding(df, group_by, order_by, value, output_col, _MAX)


def number_sorted_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add the zero-based row number within each group, for any total order.

    The blocks are the partitions of a global sort. Their boundaries depend on sampling, so the sorted rows
    are materialized before being read twice. Prefer :func:`number_rows` when there is an integer key.
    """
    position_cols = {
        "_piece": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    rows = materialize(df.orderBy(*group_by, *order_by).withColumns(position_cols))
    blocks = rows.groupBy(*group_by, "_piece").agg(
        count("*").alias("_size"), F.min("_position").alias("_first")
    )
    join_key = struct(*group_by, "_piece").alias("_key")
    offsets = blocks.select(
        join_key, "_first", row_offset("_size", group_by, ["_piece"]).alias("_offset")
    )
    row_number = expr("_position - _first + _offset").alias(output_col)
    return (
        rows.select("*", join_key).join(offsets, "_key").select(*df.columns, row_number)
    )


def row_offset(
    size_col: str, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``size_col`` over the group's preceding blocks, in a table with one row per block."""
    return coalesce(
        F.sum(size_col).over(_preceding_rows_window(group_by, order_by)), lit(0)
    )


def _preceding_rows_window(
    partition_by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    aggregator: _Aggregator,
    by_range: bool = False,
    key_bits: int = 64,
) -> DataFrame:
    """Aggregate ``value`` over the group's preceding blocks and the block's preceding rows. Reads ``df`` twice."""
    *leading_cols, sort_key = order_by
    # Wrap the group and leading columns in structs to make the join keys null-safe.
    key_exprs = {
        name: struct(*columns)
        for name, columns in (("group", group_by), ("lead", leading_cols))
        if columns
    }
    key_exprs["block"] = coalesce(
        shiftright(col(sort_key).cast("bigint"), _BLOCK_SHIFT), lit(0)
    )
    block_keys = [f"_{name}" for name in key_exprs]
    rows = df.withColumns(
        {**dict(zip(block_keys, key_exprs.values())), "_value": value}
    )

    blocks = materialize(
        rows.groupBy(*block_keys)
        .agg(aggregator.aggregate("_value"))
        .toDF(*key_exprs, "total")
    )
    group_cols = ["group"] if group_by else []
    order_cols = [name for name in key_exprs if name != "group"]
    oversized_groups = (
        blocks.groupBy(*group_cols).count().where(col("count") > 1 << _BLOCK_SHIFT)
    )
    if (
        key_bits > 2 * _BLOCK_SHIFT
        and not is_broadcastable(blocks)
        and not oversized_groups.isEmpty()
    ):
        remaining_bits = key_bits - _BLOCK_SHIFT
        prefix_totals = _aggregate_preceding(
            blocks,
            group_cols,
            order_cols,
            col("total"),
            "carried",
            aggregator,
            key_bits=remaining_bits,
        )
    else:
        prefix_totals = blocks.withColumn(
            "carried",
            aggregator.aggregate("total").over(
                _preceding_rows_window(group_cols, order_cols)
            ),
        )
    block_prefixes = prefix_totals.select(*key_exprs, "carried").toDF(
        *block_keys, "_carried"
    )
    if by_range:
        rows = rows.join(
            materialize(block_prefixes), block_keys, "left"
        ).repartitionByRange(*block_keys)
    else:
        # The window needs a shuffle by block anyway, so a shuffle hash join reuses it and avoids a broadcast.
        rows = rows.join(block_prefixes.hint("shuffle_hash"), block_keys)
    within_block = aggregator.aggregate("_value").over(
        _preceding_rows_window(block_keys, [sort_key])
    )
    return rows.withColumn(output_col, aggregator.merge("_carried", within_block)).drop(
        *block_keys, "_value", "_carried"
    )
