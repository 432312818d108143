"""General-purpose DataFrame and Column helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.session import shuffle_partitions
from guildhall.tables import Table

TableReader = Callable[[Table], DataFrame]
"""A function that reads a table, such as `Snapshot.read`. Passed to operators that read many tables."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, F.lit(name)) for name, condition in conditions.items())
    )


def repeat_rows(df: DataFrame, count_column: str, piece: int = 2_000) -> DataFrame:
    """Repeat each row by the value in `count_column`, which must be positive, and drop that column.

    To avoid skew, large counts are split into chunks of at most `piece` and repartitioned before being exploded.
    """
    chunk_starts = F.explode(F.sequence(F.lit(1), F.col(count_column), F.lit(piece)))
    chunks = df.withColumn("first_copy", chunk_starts).repartition(
        shuffle_partitions(df.sparkSession)
    )
    copy_indices = F.sequence(
        "first_copy", F.least(F.col("first_copy") + (piece - 1), F.col(count_column))
    )
    return chunks.withColumn("copy", F.explode(copy_indices)).drop(
        count_column, "first_copy", "copy"
    )
