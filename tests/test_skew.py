"""Tests that rows with a hot key are distributed across tasks when broadcast joins are disabled."""

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, struct, to_json

from holdfast.models.vocabularies import JoinedVocabularies
from holdfast.operators import scoring
from holdfast.operators.skew import (
    cross_join_sharded,
    in_shards,
    is_broadcastable,
    join_skewed,
    build_broadcast_lookup,
)
from holdfast.session import create_local_df
from holdfast.sources.tables import SCHEMAS
from tests.support import rows


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(to_json(struct("*"))))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_distributes_hot_key_and_matches_plain_join(
    spark, as_on_a_cluster, how
):
    logs = spark.range(9000).selectExpr(
        "id", "if(id % 10 > 0, 'hot', nullif(string(id % 70), '0')) AS run"
    )
    runs = logs.groupBy("run").count().where("run != '10'")
    joined = join_skewed(logs, runs, ["run"], "count", ["id"], how)
    assert rows(joined) == rows(logs.join(runs, "run", how))
    assert how == "left_anti" or max_partition_fraction(joined) < 0.45


def test_vocabulary_lookup_distributes_hot_token(spark, as_on_a_cluster):
    vocabularies = JoinedVocabularies(
        create_local_df(spark, [("base", "the", 2, 0, 0, 0)], SCHEMAS["model_tokens"])
    )
    texts = spark.range(1000).selectExpr(
        "struct('base' AS run, id) AS _key", "concat(repeat('the ', 20), id) AS text"
    )
    assert max_partition_fraction(vocabularies._look_up(texts, "text")) < 0.45


def test_sharded_cross_join_balances_partitions(spark, as_on_a_cluster):
    pairs = cross_join_sharded(spark.range(8000), "id", spark.range(3).toDF("run"))
    assert (
        pairs.distinct().count() == pairs.count() == 24_000
        and max_partition_fraction(pairs) < 0.14
    )


def test_predictions_for_hot_example_are_pre_aggregated(
    spark, as_on_a_cluster, monkeypatch
):
    sharded_dfs = []
    monkeypatch.setattr(
        scoring,
        "in_shards",
        lambda *args: sharded_dfs.append(in_shards(*args)) or sharded_dfs[-1],
    )
    example_id_expr = "if(id % 3 = 0, 0, id) AS example_id"
    predictions = spark.range(9000).selectExpr(
        "id AS prediction_id",
        "'qa' AS run",
        example_id_expr,
        "string(id) AS prediction",
    )
    answers = scoring.get_latest_answers_with_counts(
        predictions, shard_by=col("example_id")
    )
    columns = ("run", "example_id", "prediction", "n_answers")
    assert rows(answers, *columns) == rows(
        scoring.get_latest_answers_with_counts(predictions), *columns
    )
    assert max_partition_fraction(sharded_dfs[0]) < 0.15


def test_broadcast_lookup_returns_none_on_code_collision(spark):
    keys = spark.range(100).selectExpr("id % 3 AS key")
    assert rows(build_broadcast_lookup(keys, "key", col("key") + 5)) == [
        (0, 5),
        (1, 6),
        (2, 7),
    ]
    assert build_broadcast_lookup(keys, "key", col("key") % 2) is None


def test_is_broadcastable_enforces_row_and_byte_limits(spark):
    assert is_broadcastable(spark.range(10_000)) and not is_broadcastable(
        spark.range(10_001)
    )
    narrow, wide = (
        spark.range(100).selectExpr(f"array(repeat('x', {size}))")
        for size in (1000, 1_000_000)
    )
    assert is_broadcastable(narrow) and not is_broadcastable(wide)
