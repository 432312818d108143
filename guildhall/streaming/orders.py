"""Streaming jobs that incrementally update orders, the report and daily counts.

Messages can arrive weeks late and none may be dropped, so no watermark could evict state from Spark's state store.
These jobs keep their state in month-partitioned warehouse tables instead. Each batch is deduplicated to
one row per key and looked up in those tables. The lookup reads only files that may contain the batch's keys and
avoids shuffling them as long as the batch is small enough to broadcast.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from guildhall.operators.changes import narrowed_to, find_newer_states
from guildhall.operators.conform import (
    deduplicate_entity,
    get_latest_states,
    find_null_key_rows,
    sum_null_key_counts,
)
from guildhall.operators.status_log import (
    update_daily_counts,
    find_new_or_earlier_arrivals,
    deduplicate_status_changes,
)
from guildhall.plans.loading import append_rows
from guildhall.plans.maintenance import ERASURES
from guildhall.plans.merging import merge_changes
from guildhall.plans.register import one_load
from guildhall.plans.reporting import refresh_report
from guildhall.plans.syncing import upsert_order_batch
from guildhall.session import run_concurrently
from guildhall.sources.warehouse import Transaction, Warehouse, count_rows_per_partition
from guildhall.streaming.batches import Pace, start_stream, read_table_stream
from guildhall.tables import (
    APPLIED_ORDER_STATES,
    DAILY_STATUS_COUNTS,
    F_ORDERS,
    ORDER,
    ORDER_STATES,
    SITE2_ORDERS,
    SITE3_ORDER_LOG,
    STATUS_CHANGES,
    Table,
)


def load_new_orders(
    warehouse: Warehouse,
    path: str,
    load_time: datetime | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append each site 2 order to the fact table the first time its ID is seen.

    Each batch is registered as a load, timestamped with `load_time` or, by default, its processing time.
    """

    def append_new_orders(tx: Transaction, batch_df: DataFrame) -> None:
        orders_df = _materialise_and_quarantine(
            tx, batch_df, SITE2_ORDERS, deduplicate_entity(batch_df, ORDER)
        )
        stored_df = narrowed_to(tx.read(F_ORDERS), orders_df, ORDER.key)
        with one_load(tx, load_time):
            append_rows(tx, ORDER, orders_df.join(stored_df, ORDER.key, "left_anti"))

    stream_df = read_table_stream(warehouse.spark, path, SITE2_ORDERS, pace).select(
        *ORDER.columns
    )
    return start_stream(
        warehouse,
        _versioned_stream_name(warehouse, "new_orders"),
        stream_df,
        append_new_orders,
        pace,
    )


def track_order_states(
    warehouse: Warehouse, path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert each order's latest state from site 3's log into `order_states`, handling out-of-order entries."""

    def upsert_states(tx: Transaction, batch_df: DataFrame) -> None:
        merge_changes(tx, ORDER_STATES, _find_newer_states(tx, batch_df, ORDER_STATES))

    stream_df = read_table_stream(warehouse.spark, path, SITE3_ORDER_LOG, pace)
    return start_stream(
        warehouse,
        _versioned_stream_name(warehouse, "order_states"),
        stream_df,
        upsert_states,
        pace,
    )


def start_report_refresh(
    warehouse: Warehouse,
    path: str,
    as_of: date,
    load_time: datetime | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert each order's latest state from site 3's log into the fact table and refresh the report.

    This job has its own state table, so `track_order_states` can consume the same feed. Only the craftsman months
    affected by a batch are recomputed, and the state, fact and report tables are updated in the same commit.
    """

    def upsert_and_refresh(tx: Transaction, batch_df: DataFrame) -> None:
        states_df = _find_newer_states(tx, batch_df, APPLIED_ORDER_STATES)

        def update_fact_and_report() -> None:
            with one_load(tx, load_time):
                upsert_order_batch(tx, states_df)
            refresh_report(tx, as_of)

        run_concurrently(
            tx.spark,
            update_fact_and_report,
            lambda: merge_changes(tx, APPLIED_ORDER_STATES, states_df),
        )

    stream_df = read_table_stream(warehouse.spark, path, SITE3_ORDER_LOG, pace)
    return start_stream(
        warehouse,
        _versioned_stream_name(warehouse, "report"),
        stream_df,
        upsert_and_refresh,
        pace,
    )


def count_status_changes(
    warehouse: Warehouse, path: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain `daily_status_counts`: how many orders entered each status per day, and how many changes arrived late.

    `status_changes` records every change already counted, so duplicate messages are counted only once.
    """

    def update_counts(tx: Transaction, batch_df: DataFrame) -> None:
        incoming_df = tx.scratch.keep(deduplicate_status_changes(batch_df))
        stored_df = tx.read(
            STATUS_CHANGES, count_rows_per_partition(STATUS_CHANGES, incoming_df)
        )
        arrivals_df = tx.scratch.keep(
            find_new_or_earlier_arrivals(
                incoming_df, narrowed_to(stored_df, incoming_df, ORDER.key)
            )
        )
        run_concurrently(
            tx.spark,
            lambda: tx.append(STATUS_CHANGES, arrivals_df),
            lambda: tx.replace(
                DAILY_STATUS_COUNTS,
                update_daily_counts(tx.read(DAILY_STATUS_COUNTS), arrivals_df),
            ),
        )

    stream_df = read_table_stream(warehouse.spark, path, SITE3_ORDER_LOG, pace).select(
        *STATUS_CHANGES.columns
    )
    return start_stream(warehouse, "status_counts", stream_df, update_counts, pace)


def _versioned_stream_name(warehouse: Warehouse, name: str) -> str:
    """Version the stream name so that it gets a new checkpoint each time its target tables are erased."""
    erasures = warehouse.snapshot().marks.get(ERASURES)
    return f"{name}_{erasures}" if erasures else name


def _materialise_and_quarantine(
    tx: Transaction, batch_df: DataFrame, source: Table, deduplicated_df: DataFrame
) -> DataFrame:
    """Materialise and return `deduplicated_df` while concurrently quarantining the batch's null-key rows."""
    null_keys_df = sum_null_key_counts(
        find_null_key_rows(batch_df, ORDER, source.name), ORDER
    )
    materialised_df, _ = run_concurrently(
        tx.spark,
        lambda: tx.scratch.keep(deduplicated_df),
        lambda: tx.append(ORDER.null_keys, null_keys_df),
    )
    return materialised_df


def _find_newer_states(
    tx: Transaction, batch_df: DataFrame, state_table: Table
) -> DataFrame:
    incoming_df = _materialise_and_quarantine(
        tx, batch_df, SITE3_ORDER_LOG, get_latest_states(batch_df)
    )
    return tx.scratch.keep(
        find_newer_states(
            incoming_df, narrowed_to(tx.read(state_table), incoming_df, ORDER.key)
        )
    )
