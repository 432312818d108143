"""Upserts: insert new ids and overwrite changed rows in full. Rows are never deleted."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.functions.dates import timestamp_ntz_literal
from guildhall.operators.changes import find_changed_rows, narrowed_to
from guildhall.operators.conform import conform_entity, get_latest_states
from guildhall.plans import register
from guildhall.plans.merging import merge_changes, read_merge_candidates
from guildhall.plans.quarantine import quarantine_null_keys
from guildhall.plans.reporting import refresh_report
from guildhall.session import run_concurrently
from guildhall.sources.warehouse import Transaction, Warehouse
from guildhall.tables import ENTITIES, F_ORDERS, ORDER, SITE3_ORDER_LOG, EntitySpec

log = logging.getLogger(__name__)

ORDER_LOG_WATERMARK = "order_log_applied_until"


def upsert_rows(
    tx: Transaction, entity: EntitySpec, source_df: DataFrame, target_df: DataFrame
) -> None:
    """Upsert `source_df`, which has one row per id. `target_df` must include all existing rows with those ids.

    The changes are computed and written once. The same files are then merged into the table, recorded as
    pending for the next report refresh, and retained as the entity's history.
    """
    changes_df = register.require_open_load(tx).stamp(
        find_changed_rows(source_df, target_df, entity)
    )
    new_segments = tx.append(entity.history, changes_df)
    changes_df = tx.read_segments(entity.history, new_segments)
    if new_segments:
        tx.share(entity.pending, new_segments)
        merge_changes(tx, entity.table, changes_df)
    if log.isEnabledFor(logging.INFO):
        insert_count, update_count = changes_df.agg(
            F.count_if(F.isnull("previous")), F.count("previous")
        ).first()
        log.info(
            "Added %d rows to %s and replaced %d",
            insert_count,
            entity.table.name,
            update_count,
        )


def upsert_order_batch(tx: Transaction, states_df: DataFrame) -> None:
    """Upsert a materialised batch of order states that is small relative to the fact table."""
    upsert_rows(
        tx, ORDER, states_df, narrowed_to(tx.read(F_ORDERS), states_df, ORDER.key)
    )


def upsert_from_sites(tx: Transaction, entity: EntitySpec) -> None:
    """Upsert an entity from all its source sites, and quarantine source rows with a null key."""
    register.require_open_load(tx)
    run_concurrently(
        tx.spark,
        lambda: upsert_rows(
            tx,
            entity,
            conform_entity(tx.read, entity),
            read_merge_candidates(tx, entity, entity.sources),
        ),
        lambda: quarantine_null_keys(tx, entity, entity.sources),
    )


def sync_warehouse(
    warehouse: Warehouse, load_time: datetime, as_of: date
) -> register.Load:
    """Run an incremental load: upsert every entity from all sites and refresh the affected report rows.

    The register, tables and report are committed atomically. Readers see them change together, and a
    failed run leaves them unchanged.
    """
    with warehouse.transaction() as tx, register.one_load(tx, load_time) as load:
        run_concurrently(
            tx.spark, *(partial(upsert_from_sites, tx, entity) for entity in ENTITIES)
        )
        refresh_report(tx, as_of)
        tx.marks[ORDER_LOG_WATERMARK] = load_time.isoformat()
    return load


def apply_order_log(
    warehouse: Warehouse, load_time: datetime, since_last_read: bool = False
) -> register.Load:
    """Upsert orders with site 3 log entries received since the last registered load.

    Each order's state is derived from its full log, so a late-arriving entry never overwrites a newer one. The
    register row is committed with the fact table, so a failed run does not advance the cutoff.

    Loads that do not read the log also advance that cutoff. If they run in between, pass `since_last_read` to resume
    from the watermark set by the last run of this job or of `sync_warehouse`, if there was one.
    """
    with warehouse.transaction() as tx:
        watermark = since_last_read and tx.marks.get(ORDER_LOG_WATERMARK)
        cutoff = (
            datetime.fromisoformat(watermark) if watermark else register.load_time(tx)
        )
        states_df = tx.scratch.keep(_read_unapplied_states(tx, cutoff))
        with register.one_load(tx, load_time) as load:
            upsert_order_batch(tx, states_df)
        tx.marks[ORDER_LOG_WATERMARK] = load_time.isoformat()
    return load


def _read_unapplied_states(tx: Transaction, cutoff: datetime | None) -> DataFrame:
    order_log_df = tx.read(SITE3_ORDER_LOG)
    if cutoff is None:
        return get_latest_states(order_log_df)
    changed_ids_df = tx.scratch.keep(
        order_log_df.filter(F.col("received_at") > timestamp_ntz_literal(cutoff))
        .select(ORDER.key)
        .distinct()
    )
    # A small id set filters the log scan. A large one is semi-joined after hot keys have been reduced to one row.
    return get_latest_states(narrowed_to(order_log_df, changed_ids_df, ORDER.key)).join(
        changed_ids_df, ORDER.key, "left_semi"
    )
