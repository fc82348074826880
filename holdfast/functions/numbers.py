"""Numeric predicates and counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, propagating nulls. NaN yields false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery for use in another DataFrame's expressions."""
    return df.agg(count("*")).scalar()
