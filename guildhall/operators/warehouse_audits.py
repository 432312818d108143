"""Warehouse audits covering load history and table sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.functions.dates import month_start
from guildhall.operators.frames import TableReader, union_all
from guildhall.operators.measures import filter_dated_orders, report_period
from guildhall.tables import ENTITIES, LOAD_REGISTER, Table


def summarise_load_history(read_table: TableReader) -> DataFrame:
    """For each registered load, count the rows in each table that were last written by that load."""
    count_columns = [f"{entity.name}_rows" for entity in ENTITIES]
    counts_by_load = (
        union_all(
            read_table(entity.table).select("load_dttm", F.lit(True).alias(column))
            for entity, column in zip(ENTITIES, count_columns)
        )
        .groupBy("load_dttm")
        .agg(*(F.count(column).alias(column) for column in count_columns))
    )
    return (
        read_table(LOAD_REGISTER)
        .join(counts_by_load, "load_dttm", "left")
        .fillna(0, count_columns)
        .select(
            "id",
            "load_dttm",
            *count_columns,
            (F.greatest(*count_columns) == 0).alias("is_empty"),
        )
    )


def count_late_orders_by_load(orders: DataFrame) -> DataFrame:
    """Count late-arriving orders per load and month. An order is late if it was loaded after its month ended."""
    load_date = F.col("load_dttm").cast("date")
    return (
        filter_dated_orders(orders)
        .filter(F.col("month") < month_start(load_date))
        .groupBy("load_dttm", "month")
        .agg(
            report_period(),
            F.count("*").alias("order_count"),
            F.count_distinct("craftsman_id").alias("craftsman_count"),
            F.max(F.datediff(load_date, "order_created_date")).alias("max_lag_days"),
        )
        .drop("month")
    )


def compare_row_counts(
    read_before: TableReader, read_after: TableReader, tables: Sequence[Table]
) -> DataFrame:
    """Return each table's row count in two warehouse snapshots, along with the difference."""
    counts = union_all(
        read_table(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias(label)
        )
        for table in tables
        for label, read_table in (("before", read_before), ("after", read_after))
    )
    return counts.groupBy("table_name").agg(
        F.sum("before").alias("rows_before"),
        (F.sum("after") - F.sum("before")).alias("rows_added"),
        F.sum("after").alias("rows_after"),
    )


def count_distinct_keys(read_table: TableReader, tables: Sequence[Table]) -> DataFrame:
    """Count the distinct keys in each keyed table. Fewer keys than rows means that a load wrote duplicates."""
    return union_all(
        read_table(table)
        .select(*table.key)
        .distinct()
        .agg(F.lit(table.name).alias("table_name"), F.count("*").alias("distinct_keys"))
        for table in tables
    )


def compute_table_stats(read_table: TableReader, tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count, the min and max of its first column and its oldest load time, if any."""
    return union_all(
        read_table(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(table.columns[0]).alias("min_id"),
            F.max(table.columns[0]).alias("max_id"),
            *(
                [F.min("load_dttm").alias("oldest_load_dttm")]
                if "load_dttm" in table.types
                else []
            ),
        )
        for table in tables
    )
