from collections import Counter
from math import sqrt

import pytest
from pyspark.sql.functions import desc, lit, xxhash64

from holdfast.errors import InputError
from holdfast.operators import sampling
from holdfast.operators.sampling import (
    sample_exact,
    assign_nested_samples,
    split_by_ratio,
)
from tests.support import physical_plan, rows


def make_examples_df(spark, count):
    return spark.range(count).selectExpr("id * 3 - 50 AS example_id")


@pytest.mark.parametrize(
    ("count", "size"), [(650, 97), (100, 15), (7, 1), (6, 0), (0, 0)]
)
def test_sample_has_exact_size(spark, count, size):
    assert sample_exact(make_examples_df(spark, count), 15).count() == size


def test_sample_size_is_unaffected_by_floating_point_error(spark):
    assert sample_exact(make_examples_df(spark, 100), 29).count() == 29
    assert sample_exact(make_examples_df(spark, 1000), 0.7).count() == 7
    assert sample_exact(make_examples_df(spark, 9), 100).count() == 9


def test_multi_pass_sample_matches_first_rows_in_hash_order(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    df = make_examples_df(spark, 5000)
    assert rows(sample_exact(df, 15)) == rows(
        df.orderBy(xxhash64(lit("replay:42"), "example_id")).limit(750)
    )


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = make_examples_df(spark, 2000)
    sampled_rows = rows(sample_exact(df, 15))
    assert sampled_rows == rows(
        sample_exact(df.orderBy(desc("example_id")).repartition(5), 15)
    )
    assert sampled_rows != rows(sample_exact(df, 15, seed=7))


def test_samples_are_nested(spark):
    df = make_examples_df(spark, 1234)
    nested_df = assign_nested_samples(df, [50, 1, 15, 5])
    assert rows(nested_df.groupBy("min_percent").count()) == [
        (None, 617),
        (1, 12),
        (5, 49),
        (15, 124),
        (50, 432),
    ]
    assert rows(nested_df.where("min_percent <= 15"), "example_id") == rows(
        sample_exact(df, 15)
    )


@pytest.mark.parametrize("count", [1, 19, 20_001])
def test_splits_are_exact_and_independent_of_id_order(spark, count):
    splits = [
        split for _, split in rows(split_by_ratio(make_examples_df(spark, count)))
    ]
    n_train = 65 * count // 100
    n_train_and_test = 90 * count // 100
    assert Counter(splits) == Counter(
        train=n_train, test=n_train_and_test - n_train, val=count - n_train_and_test
    )
    size = count // 4
    for start in range(0, 4 * size, size) if size >= 100 else ():
        assert abs(
            splits[start : start + size].count("train") / size - 0.65
        ) < 4 * sqrt(0.65 * 0.35 / size)


def test_replay_sample_is_independent_of_split_with_same_seed(spark):
    split_counts = Counter(
        split
        for _, split in rows(
            sample_exact(split_by_ratio(make_examples_df(spark, 4000)), 15)
        )
    )
    assert split_counts["val"] > 30 and split_counts["test"] > 100


def test_splitting_does_not_shuffle(spark):
    assert "Exchange" not in physical_plan(split_by_ratio(make_examples_df(spark, 100)))


def test_rejects_duplicate_keys_at_sample_boundary(spark):
    with pytest.raises(InputError, match="no two rows share"):
        sample_exact(spark.range(10).selectExpr("7 AS example_id"), 50)


def test_rejects_invalid_percentages_and_ratios(spark):
    with pytest.raises(ValueError):
        sample_exact(make_examples_df(spark, 5), 101)
    with pytest.raises(ValueError):
        split_by_ratio(make_examples_df(spark, 5), {"train": 2, "test": -1})
