"""Streaming queries that each run until all of a site's Parquet files under `data_dir` are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildhall.queries.workspace import (
    AS_OF,
    LOAD_TIME,
    create_empty_warehouse,
    get_feed_path,
    create_working_copy,
)
from guildhall.streaming import orders
from guildhall.tables import (
    CRAFTSMAN_REPORT,
    DAILY_STATUS_COUNTS,
    F_ORDERS,
    ORDER_STATES,
    SITE2_ORDERS,
    SITE3_ORDER_LOG,
)


def stream_load_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream site 2 orders into the order fact table, appending each new ID once, and return the table."""
    warehouse = create_working_copy(spark, data_dir)
    orders.load_new_orders(
        warehouse, get_feed_path(data_dir, SITE2_ORDERS), LOAD_TIME
    ).awaitTermination()
    return warehouse.read(F_ORDERS)


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream site 3's log, including late and duplicate events, and return the latest state of each order."""
    warehouse = create_empty_warehouse(spark)
    orders.track_order_states(
        warehouse, get_feed_path(data_dir, SITE3_ORDER_LOG)
    ).awaitTermination()
    return warehouse.read(ORDER_STATES)


def stream_refresh_report(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    """Refresh and return the craftsman report by streaming site 3's log. `feed` overrides the log path."""
    warehouse = create_working_copy(spark, data_dir)
    feed = feed or get_feed_path(data_dir, SITE3_ORDER_LOG)
    orders.start_report_refresh(warehouse, feed, AS_OF, LOAD_TIME).awaitTermination()
    return warehouse.read(CRAFTSMAN_REPORT)


def stream_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes in site 3's log by day and status, along with how many arrived more than a day late."""
    warehouse = create_empty_warehouse(spark)
    orders.count_status_changes(
        warehouse, get_feed_path(data_dir, SITE3_ORDER_LOG)
    ).awaitTermination()
    return warehouse.read(DAILY_STATUS_COUNTS)
