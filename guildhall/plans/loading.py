"""Insert-only load: rows with new ids are appended, and existing rows are never updated."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from guildhall.operators.changes import find_new_rows
from guildhall.operators.conform import deduplicate_entity
from guildhall.plans.landing import land_delivery
from guildhall.plans.merging import read_merge_candidates
from guildhall.plans.quarantine import quarantine_null_keys
from guildhall.plans.register import (
    Load,
    close_load,
    current_load,
    open_load,
    require_open_load,
)
from guildhall.plans.reporting import read_report, rebuild_report
from guildhall.session import run_concurrently
from guildhall.sources.warehouse import Transaction, Warehouse
from guildhall.tables import DIMENSIONS, ENTITIES, ORDER, SITE1_WIDE, EntitySpec

log = logging.getLogger(__name__)


def append_rows(tx: Transaction, entity: EntitySpec, rows: DataFrame) -> None:
    """Append rows with the load timestamp and mark them as pending for the report. Their ids must be new."""
    segments = tx.append(entity.table, require_open_load(tx).stamp(rows))
    tx.share(entity.pending, segments)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Added %d rows to %s",
            tx.read_segments(entity.table, segments).count(),
            entity.table.name,
        )


def insert_new_rows(tx: Transaction, entity: EntitySpec) -> None:
    """Insert one row per new id from the entity's primary source, and quarantine rows with a null key."""
    require_open_load(tx)
    source = entity.primary_source
    new_rows = find_new_rows(
        tx.read(source), read_merge_candidates(tx, entity, [source]), entity
    )
    run_concurrently(
        tx.spark,
        partial(append_rows, tx, entity, new_rows),
        partial(quarantine_null_keys, tx, entity, [source]),
    )


def start_or_resume_load(warehouse: Warehouse, load_time: datetime) -> Load:
    """Resume the load left open by an earlier run, keeping its id and timestamp, or start a new one."""
    with warehouse.transaction() as tx:
        return current_load(tx) or open_load(tx, load_time)


def load_dimensions(warehouse: Warehouse) -> None:
    with warehouse.transaction() as tx:
        run_concurrently(
            tx.spark,
            *(partial(insert_new_rows, tx, dimension) for dimension in DIMENSIONS),
        )


def load_fact(warehouse: Warehouse) -> None:
    with warehouse.transaction() as tx:
        insert_new_rows(tx, ORDER)


def load_warehouse(
    warehouse: Warehouse, load_time: datetime, as_of: date | None
) -> Load:
    """Run the main pipeline: register a load, insert new dimension rows, insert new orders and rebuild the report.

    Each of the four steps is idempotent and commits separately, so an interrupted run can be completed by
    rerunning it. Committed work is preserved and the load is not registered twice.
    If `as_of` is None, the report is left for a later refresh.
    """
    load = start_or_resume_load(warehouse, load_time)
    load_dimensions(warehouse)
    load_fact(warehouse)
    with warehouse.transaction() as tx:
        if as_of is not None:
            rebuild_report(tx, as_of)
        close_load(tx)
    return load


def build_report_from_files(
    warehouse: Warehouse, delivery: str, load_time: datetime, as_of: date
) -> DataFrame:
    """Reset all tables, land a directory of CSV files, run the initial load and return the report."""
    land_delivery(warehouse, delivery, start_afresh=True)
    load_warehouse(warehouse, load_time, as_of)
    return read_report(warehouse)


def split_site1(tx: Transaction) -> None:
    """Split site 1's wide table into four entity tables, deduplicated by id. See `EntitySpec.site1_table`."""
    wide_df = tx.read(SITE1_WIDE)
    run_concurrently(
        tx.spark,
        *(
            partial(tx.replace, entity.site1_table, deduplicate_entity(wide_df, entity))
            for entity in ENTITIES
        ),
    )
