"""Replay: mixing a sample of an earlier task into a later task's training rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from holdfast.errors import require_columns
from holdfast.operators.sampling import DEFAULT_SEED, sample_exact
from holdfast.tasks import Task

# Percentage of the earlier task's training rows to replay.
REPLAY_PERCENT = 15


def tag_source(examples: DataFrame, dataset: str) -> DataFrame:
    """Set the ``dataset`` column to the dataset name, overwriting any existing value."""
    return examples.withColumn("dataset", lit(dataset))


def prepare_dataset(examples: DataFrame, task: Task) -> DataFrame:
    """Validate and tag a task's examples, casting task columns to string to avoid type coercion in unions."""
    require_columns(
        examples, ["example_id", "split", *task.columns], f"dataset {task.name}"
    )
    cols_to_cast = [
        name
        for name, dtype in examples.dtypes
        if name in task.columns and dtype != "string"
    ]
    return tag_source(
        examples.withColumns({name: col(name).cast("string") for name in cols_to_cast}),
        task.name,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.where("split = 'train'")


def sample_replay_rows(
    examples: DataFrame, percent: float = REPLAY_PERCENT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``percent`` of the earlier task's training rows, rounding the row count down."""
    return sample_exact(filter_training_rows(examples), percent, seed)


def build_replay_mix(base: DataFrame, sample: DataFrame) -> DataFrame:
    """Union the base dataset with the training rows of a replay sample, flagging the latter as ``replayed``."""
    return union_by_name(
        [
            base.withColumn("replayed", lit(False)),
            filter_training_rows(sample).withColumn("replayed", lit(True)),
        ]
    )


def in_variant(percent: float) -> Column:
    """Return a predicate that selects the variant replaying ``percent`` from a mix with nested samples."""
    return ~col("replayed") | (col("min_percent") <= percent)


def explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Explode each row into one row per name whose condition it satisfies."""
    return explode(
        array_compact(
            array(*[when(condition, name) for name, condition in conditions.items()])
        )
    )


def compute_variant_sizes(
    mixed: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count each variant's training rows before and after mixing."""
    rows = filter_training_rows(mixed).select(
        explode_matching_names(conditions).alias("variant"), "replayed"
    )
    sizes = rows.groupBy("variant").agg(
        expr("count_if(NOT replayed) AS n_before"), count("*").alias("n_after")
    )
    return sizes.selectExpr("*", "(n_after - n_before) / n_after AS added_share")
