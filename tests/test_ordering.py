from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id

from holdfast.operators.ordering import (
    get_latest_records,
    max_before,
    number_rows,
    number_sorted_rows,
)
from holdfast.session import create_local_df
from tests.support import rows

KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(-40_000, 40_000)
TABLES = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.integers(0, 2),
        KEYS,
        st.none() | st.integers(0, 99),
    ),
    min_size=10,
    max_size=60,
    unique_by=lambda row: row[2],
)
SCHEMA = "name string, level int, key bigint, value int"
FEW_EXAMPLES = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@FEW_EXAMPLES
@given(TABLES)
def test_row_numbers_match_sort_order_within_each_group(spark, table):
    numbered_df = number_rows(
        create_local_df(spark, table, SCHEMA).repartition(3), ["name"], ["level", "key"]
    )
    expected = [
        (row[2], sum(other[0] == row[0] and other[1:3] < row[1:3] for other in table))
        for row in table
    ]
    assert rows(numbered_df, "key", "row_no") == sorted(expected)


@FEW_EXAMPLES
@given(TABLES)
def test_running_max_propagates_across_blocks(spark, table):
    def get_preceding_max(name, key):
        return max(
            (
                row[3]
                for row in table
                if row[0] == name and row[2] < key and row[3] is not None
            ),
            default=None,
        )

    result_df = max_before(
        create_local_df(spark, table, SCHEMA), ["name"], ["key"], col("value"), "most"
    )
    assert rows(result_df, "key", "most") == sorted(
        (key, get_preceding_max(name, key)) for name, _, key, _ in table
    )


def test_skewed_group_is_distributed_across_partitions(spark, as_on_a_cluster):
    numbered_df = number_rows(
        spark.range(0, 3_000_000, 3).withColumn("name", lit("hot")), ["name"], ["id"]
    )
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), expr("every(row_no * 3 = id)"))
        .collect()
    )
    assert all(stats[2] for stats in partition_stats)
    assert max(stats[1] for stats in partition_stats) < 250_000


def test_number_rows_supports_hash_keys(spark):
    numbered_df = number_rows(
        spark.range(20_000).selectExpr("xxhash64(id) AS key"), [], ["key"]
    )
    assert [row_no for _, row_no in rows(numbered_df)] == list(range(20_000))


def test_number_sorted_rows_supports_arbitrary_order_across_partitions(
    spark, as_on_a_cluster
):
    records = [
        (["hot", "hot", "cold", None][index % 4], index % 3, f"word{index * 7 % 500}")
        for index in range(500)
    ]
    df = create_local_df(spark, records, "name string, n int, word string")
    ordered = sorted(records, key=lambda row: (row[0] or "", -row[1], row[2]))
    expected = [
        (row[2], row_no)
        for _, group in groupby(ordered, lambda row: row[0])
        for row_no, row in enumerate(group)
    ]
    assert rows(
        number_sorted_rows(df, ["name"], [desc("n"), "word"], "place"), "word", "place"
    ) == sorted(expected)


def test_keeps_latest_record_even_if_value_is_null(spark):
    df = create_local_df(
        spark,
        [("a", 1, "old"), ("a", 2, None), ("a", 2, None)],
        "key string, at int, text string",
    )
    assert rows(get_latest_records(df, ["key"], "at")) == [("a", 2, None)]
