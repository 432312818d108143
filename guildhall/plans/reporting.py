"""Build, refresh and read the stored reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.functions.dates import NO_PERIOD, periods_between, timestamp_ntz_literal
from guildhall.operators import reports, sketches
from guildhall.operators.changes import narrowed_to
from guildhall.operators.frames import union_all
from guildhall.operators.report_audits import detect_report_drift
from guildhall.operators.staleness import (
    filter_orders_by_months,
    filter_report_relevant_changes,
    get_stale_months,
)
from guildhall.plans.merging import replace_partitions, replace_rows
from guildhall.plans.register import load_time, utc_now
from guildhall.session import run_concurrently
from guildhall.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    count_rows_per_partition,
)
from guildhall.tables import (
    BUYER_SKETCHES,
    CRAFTSMAN,
    CRAFTSMAN_REPORT,
    CUSTOMER_REPORT,
    D_CRAFTSMEN,
    D_CUSTOMERS,
    D_PRODUCTS,
    DIMENSIONS,
    ENTITIES,
    F_ORDERS,
    LAST_REFRESH,
    UNDATED_ORDERS,
    EntitySpec,
)

log = logging.getLogger(__name__)

AGES_AS_OF = "report_ages_as_of"


class MixedAges(ValueError):
    """Raised when a backfill's as-of date differs from the stored report's. The report is left unchanged."""


def read_report(warehouse: Warehouse, periods: list[str] | None = None) -> DataFrame:
    """Read the stored craftsman report, optionally limited to `periods`, without recomputing or modifying it."""
    return warehouse.read(CRAFTSMAN_REPORT, periods)


def read_refreshed_rows(warehouse: Warehouse) -> DataFrame:
    """Read the report rows recomputed by the latest refresh. The result is empty after a full rebuild."""
    snapshot = warehouse.snapshot()
    refreshed_df = snapshot.read(CRAFTSMAN_REPORT).join(
        snapshot.read(LAST_REFRESH), list(CRAFTSMAN_REPORT.key), "left_semi"
    )
    return refreshed_df.select(*CRAFTSMAN_REPORT.columns)


def get_report_as_of(snapshot: Snapshot) -> date | None:
    """Return the as-of date used for ages in the stored report, or None if no report has been built."""
    as_of_iso = snapshot.marks.get(AGES_AS_OF)
    return date.fromisoformat(as_of_iso) if as_of_iso else None


def build_report_for_orders(
    snapshot: Snapshot, orders: DataFrame, as_of: date
) -> DataFrame:
    """Build the report rows for `orders` using the snapshot's dimension tables."""
    craftsmen_df, customers_df, products_df = map(
        snapshot.read, (D_CRAFTSMEN, D_CUSTOMERS, D_PRODUCTS)
    )
    return reports.craftsman_report(
        orders, craftsmen_df, customers_df, products_df, as_of
    )


def build_report_for_small_batch(
    snapshot: Snapshot, orders: DataFrame, as_of: date
) -> DataFrame:
    """Build the same rows as `build_report_for_orders`, prefiltering each dimension to the referenced keys.

    `orders` should be materialised and small relative to the dimensions.
    """
    filter_tasks = (
        partial(
            narrowed_to,
            snapshot.read(entity.table),
            orders.select(entity.key).distinct(),
            entity.key,
        )
        for entity in DIMENSIONS
    )
    return reports.craftsman_report(
        orders, *run_concurrently(snapshot.spark, *filter_tasks), as_of
    )


def find_stale_months(
    snapshot: Snapshot, changes: Mapping[EntitySpec, DataFrame]
) -> DataFrame:
    """Find the craftsman months invalidated by `changes`; see `get_stale_months`.

    If every craftsman change updates an existing row, their months are looked up in the stored report.
    """
    all_craftsmen_known = (
        CRAFTSMAN in changes
        and changes[CRAFTSMAN].filter(F.isnull("previous")).isEmpty()
    )
    return get_stale_months(
        snapshot.read(F_ORDERS),
        changes,
        snapshot.read(CRAFTSMAN_REPORT) if all_craftsmen_known else None,
    )


def rebuild_report(tx: Transaction, as_of: date) -> None:
    """Rebuild the craftsman report from the full fact table, and write undated orders to a separate table."""
    _write_report_and_clear_pending(
        tx,
        lambda: tx.replace(
            CRAFTSMAN_REPORT, build_report_for_orders(tx, tx.read(F_ORDERS), as_of)
        ),
    )
    tx.clear(LAST_REFRESH)
    tx.marks[AGES_AS_OF] = as_of.isoformat()
    log.info("Rebuilt the craftsman report with ages as of %s", as_of)


def refresh_report(tx: Transaction, as_of: date) -> None:
    """Refresh the report incrementally, recomputing only the craftsman months affected by pending changes.

    Every row contains an age, so this falls back to a full rebuild if no report is stored for this `as_of`.
    """
    if get_report_as_of(tx) != as_of:
        rebuild_report(tx, as_of)
    elif changed_entities := [
        entity for entity in ENTITIES if tx.segments(entity.pending)
    ]:
        _recompute_stale_rows(
            tx,
            {
                entity: filter_report_relevant_changes(tx.read(entity.pending), entity)
                for entity in changed_entities
            },
            as_of,
        )


def refresh_report_since_load(tx: Transaction, as_of: date) -> None:
    """Refresh the report like `refresh_report`, also covering external writers that do not record pending changes.

    Rows with a `load_dttm` after the second-latest distinct load timestamp count as changed. If the register
    has no such timestamp, all rows do.
    """
    if get_report_as_of(tx) != as_of:
        rebuild_report(tx, as_of)
    else:
        watermark = load_time(tx, loads_back=1)
        _recompute_stale_rows(
            tx,
            {entity: _read_changes_since(tx, entity, watermark) for entity in ENTITIES},
            as_of,
        )


def backfill_report(
    tx: Transaction, first_period: str, last_period: str, as_of: date
) -> None:
    """Rebuild a range of monthly partitions, given as yyyy-MM. No other month is read or written.

    Ages in the other months are not recomputed, so `as_of` must match the stored report's as-of date.
    """
    if get_report_as_of(tx) not in (None, as_of):
        raise MixedAges(
            f"The report takes ages at {get_report_as_of(tx)}. Rebuild it whole to take them at {as_of}."
        )
    periods = periods_between(first_period, last_period)
    replace_partitions(
        tx,
        CRAFTSMAN_REPORT,
        build_report_for_orders(tx, tx.read(F_ORDERS, periods), as_of),
        periods,
    )
    log.info("Rebuilt report months %s to %s", first_period, last_period)


def check_report(snapshot: Snapshot) -> DataFrame:
    """Compare the stored report with a full rebuild at the same as-of date; see `detect_report_drift`."""
    as_of = get_report_as_of(snapshot) or utc_now().date()
    return detect_report_drift(
        snapshot.read(CRAFTSMAN_REPORT),
        build_report_for_orders(snapshot, snapshot.read(F_ORDERS), as_of),
    )


def rebuild_customer_report(tx: Transaction) -> None:
    report_df = reports.build_customer_report(
        tx.read(F_ORDERS), tx.read(D_CUSTOMERS), tx.read(D_PRODUCTS)
    )
    tx.replace(CUSTOMER_REPORT, report_df)


def rebuild_buyer_sketches(tx: Transaction, periods: list[str] | None = None) -> None:
    """Rebuild the monthly sketches used by `sketches.estimate_distinct_buyers`, optionally limited to `periods`."""
    tx.replace(
        BUYER_SKETCHES,
        sketches.build_monthly_buyer_sketches(tx.read(F_ORDERS, periods)),
        periods,
    )


def _read_changes_since(
    snapshot: Snapshot, entity: EntitySpec, time: datetime | None
) -> DataFrame:
    df = snapshot.read(entity.table)
    if time is not None:
        df = df.filter(F.col("load_dttm") > timestamp_ntz_literal(time))
    return union_all([df, snapshot.read(entity.pending)])


def _recompute_stale_rows(
    tx: Transaction, changes: Mapping[EntitySpec, DataFrame], as_of: date
) -> None:
    """Replace the stale rows. A row or month left without orders is simply not written again."""
    tx.replace(LAST_REFRESH, find_stale_months(tx, changes))
    stale_keys_df = tx.read(LAST_REFRESH)
    partition_counts = count_rows_per_partition(CRAFTSMAN_REPORT, stale_keys_df)

    def write_report() -> None:
        orders_df = tx.scratch.keep(
            filter_orders_by_months(tx.read(F_ORDERS, partition_counts), stale_keys_df)
        )
        replace_rows(
            tx,
            CRAFTSMAN_REPORT,
            stale_keys_df,
            build_report_for_small_batch(tx, orders_df, as_of),
            partition_counts,
        )

    _write_report_and_clear_pending(tx, write_report)
    log.info(
        "Refreshed %d rows of the craftsman report in %d months",
        sum(partition_counts.values()),
        len(partition_counts),
    )


def _write_report_and_clear_pending(
    tx: Transaction, write_report: Callable[[], None]
) -> None:
    """Write the report and the undated orders table concurrently, then clear all pending changes."""
    run_concurrently(
        tx.spark,
        write_report,
        lambda: tx.replace(UNDATED_ORDERS, tx.read(F_ORDERS, [NO_PERIOD])),
    )
    for entity in ENTITIES:
        tx.clear(entity.pending)
