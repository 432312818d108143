"""Exact per-group medians, percentiles and modes, computed from value counts without collecting any group.

Rows are first counted per value, which Spark partially aggregates before the shuffle. Only that histogram is
sorted, so the cost for a group scales with its number of distinct values rather than its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def middle_value(keys: Sequence[str], value_column: str, count_column: str) -> Column:
    """Return the value for rows at the group's median position, weighted by `count_column`, and null otherwise.

    One or two rows per group match, and the mean of their values is the interpolated median. Several rows
    may have the same value. Null values are ignored.
    """
    weight = F.when(F.isnotnull(value_column), F.col(count_column))
    window = Window.partitionBy(*keys).orderBy(value_column)
    running_total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return F.when(
        (2 * running_total >= total) & (2 * (running_total - weight) <= total),
        F.col(value_column),
    )


def compute_median_and_mean(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Compute the `count`, interpolated `median` and `mean` of the non-null integers in `value` per group."""
    return (
        df.select(*keys, value.cast("bigint").alias("value"))
        .filter(F.isnotnull("value"))
        .groupBy(*keys, "value")
        .count()
        .withColumn("middle", middle_value(keys, "value", "count"))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            F.avg("middle").alias("median"),
            (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean"),
        )
    )


def compute_percentile(
    df: DataFrame, keys: Sequence[str], value: Column, percent: int
) -> DataFrame:
    """Compute the nearest-rank percentile of `value` per group, ignoring nulls. `percent` ranges from 0 to 100."""
    window = Window.partitionBy(*keys)
    meets_threshold = 100 * F.sum("count").over(
        window.orderBy("value")
    ) >= percent * F.sum("count").over(window)
    return (
        df.groupBy(*keys, value.alias("value"))
        .count()
        .filter(F.isnotnull("value"))
        .withColumn("reached", meets_threshold)
        .filter("reached")
        .groupBy(*keys)
        .agg(F.min("value").alias("value"))
    )


def most_frequent_value(value_column: str, count_column: str) -> Column:
    """Return an aggregate that picks the value with the highest count. Ties go to the smallest value, nulls last."""
    return F.min_by(
        value_column,
        F.struct(
            -F.col(count_column), F.col(value_column).isNull(), F.col(value_column)
        ),
    )
