"""Grouped aggregations. All use map-side partial aggregation, so hot keys shuffle few rows.

Rows with a null key are excluded.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    stddev_pop,
    when,
)


def aggregate_by_key(
    df: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key, with one column per named aggregate."""
    return (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(*aggregates.values())
        .toDF(key, *aggregates)
    )


def count_by_key(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Count rows per key, including duplicates."""
    return aggregate_by_key(df, key, {alias: count("*")})


def sum_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Sum the given columns per key, preserving their names."""
    return aggregate_by_key(df, key, {name: F.sum(name) for name in columns})


def sum_count_by_key(
    df: DataFrame, key: str, value: Column, sum_alias: str, count_alias: str
) -> DataFrame:
    """Return the sum of `value` and the row count per key."""
    return aggregate_by_key(df, key, {sum_alias: F.sum(value), count_alias: count("*")})


def min_by_key(df: DataFrame, key: str, value: Column, alias: str) -> DataFrame:
    """Return the minimum value per key, or null if all of its values are null."""
    return aggregate_by_key(df, key, {alias: F.min(value)})


def conditional_counts(
    df: DataFrame, key: str, predicates: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each named predicate per key, in a single pass."""
    return aggregate_by_key(
        df, key, {name: count_if(p) for name, p in predicates.items()}
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of a column with its `frequency`."""
    return count_by_key(df, column, "frequency")


def column_mode(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the mode (the smallest value on ties), or no rows if all values are null.

    Avoids Spark's `mode` aggregate, which would collect every distinct value in a single task.
    """
    return (
        value_counts(df, column)
        .orderBy(desc("frequency"), column)
        .limit(1)
        .select(column)
    )


def finite_mean(column: str) -> Column:
    """Compute an overflow-safe mean of finite values. The result is exact for a constant column."""
    mean = _without_overflow(avg, column)
    return greatest(F.min(column), least(F.max(column), mean))


def finite_stddev(column: str) -> Column:
    """Compute an overflow-safe population standard deviation of finite values; 0 if all are equal."""
    stddev = _without_overflow(stddev_pop, column)
    return when(F.min(column) == F.max(column), 0.0).otherwise(stddev)


def _without_overflow(aggregate: Callable[[Column], Column], column: str) -> Column:
    unscaled = aggregate(col(column))
    scale = 2.0**600
    rescaled = aggregate(col(column) / scale) * scale
    return when(F.abs(unscaled) < float("inf"), unscaled).otherwise(rescaled)


def first_by_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Keep the first row per key in the given order. Later rows are pruned before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
