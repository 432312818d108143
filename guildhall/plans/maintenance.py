"""Warehouse maintenance: truncation, load rollback, compaction and vacuuming."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.functions.dates import timestamp_ntz_literal
from guildhall.plans.merging import merge_corrections, remove_rows
from guildhall.plans.register import OPEN_LOAD, close_load, current_load
from guildhall.plans.reporting import AGES_AS_OF, refresh_report, get_report_as_of
from guildhall.plans.syncing import ORDER_LOG_WATERMARK
from guildhall.session import run_concurrently
from guildhall.sources.files import get_total_bytes
from guildhall.sources.warehouse import Segment, Transaction, Warehouse
from guildhall.tables import (
    APPLIED_ORDER_STATES,
    BUYER_SKETCHES,
    CRAFTSMAN,
    CUSTOMER,
    CUSTOMER_REPORT,
    ENTITIES,
    F_ORDERS,
    LAST_REFRESH,
    LOAD_REGISTER,
    ORDER_STATES,
    UNDATED_ORDERS,
    WAREHOUSE_TABLES,
    EntitySpec,
    Table,
)

log = logging.getLogger(__name__)

ERASURES = "erasures"

# Segments below this size in bytes are too small to fill one read task.
SMALL_SEGMENT = 128 << 20

# Derived tables that must be cleared when the warehouse tables are truncated.
_DEPENDENT_TABLES = (
    CUSTOMER_REPORT,
    BUYER_SKETCHES,
    LAST_REFRESH,
    UNDATED_ORDERS,
    ORDER_STATES,
    APPLIED_ORDER_STATES,
    *(entity.history for entity in ENTITIES),
    *(entity.pending for entity in ENTITIES),
)


def truncate_warehouse(warehouse: Warehouse) -> None:
    """Truncate the report, fact table, dimensions and load register, along with all derived tables.

    Every table keeps its schema and stays readable. Source tables and their quarantines are not affected.
    The order streams lose their state and replay their entire feed on the next start.
    """
    tables = (*_DEPENDENT_TABLES, *WAREHOUSE_TABLES)
    with warehouse.transaction() as tx:
        if any(tx.tables.get(table.name) for table in tables):
            tx.marks[ERASURES] = tx.marks.get(ERASURES, 0) + 1
        for table in tables:
            tx.clear(table)
        for mark in (AGES_AS_OF, OPEN_LOAD, ORDER_LOG_WATERMARK):
            tx.marks.pop(mark, None)
    log.info("Erased %s", ", ".join(table.name for table in WAREHOUSE_TABLES))


def roll_back_loads(warehouse: Warehouse, since: datetime, as_of: date) -> None:
    """Roll back loads at or after `since`: delete their rows, refresh the report and update the load register.

    Previous values are not restored, so the next load inserts those ids as new. The rollback is idempotent
    and runs in a single commit.
    """
    in_rollback_range = F.col("load_dttm") >= timestamp_ntz_literal(since)
    with warehouse.transaction() as tx:

        def roll_back_entity(entity: EntitySpec) -> None:
            segments = tx.append(
                entity.pending,
                tx.read(entity.table)
                .filter(in_rollback_range)
                .withColumn("previous", F.lit(None)),
            )
            remove_rows(tx, entity.table, tx.read_segments(entity.table, segments))

        if tx.segments(APPLIED_ORDER_STATES):
            applied_states = tx.read(APPLIED_ORDER_STATES).join(
                tx.read(F_ORDERS).filter(in_rollback_range), "order_id", "left_semi"
            )
            remove_rows(tx, APPLIED_ORDER_STATES, tx.scratch.keep(applied_states))
        run_concurrently(
            tx.spark, *(partial(roll_back_entity, entity) for entity in ENTITIES)
        )
        refresh_report(tx, as_of)

        if not tx.read(LOAD_REGISTER).filter(in_rollback_range).isEmpty():
            tx.replace(LOAD_REGISTER, tx.read(LOAD_REGISTER).filter(~in_rollback_range))
        if (load := current_load(tx)) and load.time >= since:
            close_load(tx)
        if tx.marks.get(ORDER_LOG_WATERMARK, "") >= since.isoformat():
            del tx.marks[ORDER_LOG_WATERMARK]
    log.info("Withdrew the loads since %s", since)


def compact(warehouse: Warehouse, table: Table, most_segments: int = 4) -> None:
    """Compact the small files left by repeated appends and merge corrections, without changing the table's rows.

    A table still backed by adopted Parquet files is fully rewritten into the warehouse's native layout.
    """
    with warehouse.transaction() as tx:
        _normalise_layout(tx, table)
        merge_small_segments(tx, table, most_segments)


def _normalise_layout(tx: Transaction, table: Table) -> None:
    if tx.is_laid_out(table):
        merge_corrections(tx, table)
    else:
        tx.replace(_with_storage_schema(table), tx.read(_with_storage_schema(table)))


def merge_small_segments(tx: Transaction, table: Table, most_segments: int) -> None:
    """Merge a partition's small segments into one if there are more than `most_segments`. Large ones are skipped."""

    def filter_fragmented(segments: Sequence[Segment]) -> list[Segment]:
        segment_counts = Counter(
            segment.partition for segment in segments if segment.partition
        )
        return [
            segment
            for segment in segments
            if segment_counts[segment.partition] > most_segments
        ]

    candidates = filter_fragmented(tx.segments(table))
    small_segments = [
        segment
        for segment in candidates
        if get_total_bytes(tx.spark, [segment.path]) < SMALL_SEGMENT
    ]
    if segments_to_merge := filter_fragmented(small_segments):
        df = tx.read_segments(_with_storage_schema(table), segments_to_merge)
        tx.retire(table, segments_to_merge)
        tx.append(
            _with_storage_schema(table),
            df if table.partition_by else df.hint("rebalance"),
        )
        log.info("Merged %d small segments of %s", len(segments_to_merge), table.name)


def vacuum(warehouse: Warehouse) -> list[str]:
    """Purge overwritten and deleted rows from storage, and return the paths left for the caller to delete.

    A single commit first removes outdated rows from all live files and clears the name and address history.
    Unreferenced files written through this `Warehouse` instance are then deleted. Files from earlier runs are only
    listed, since other readers or branches may still reference them. An interrupted vacuum loses no current rows.
    """
    with warehouse.transaction() as tx:
        if as_of := get_report_as_of(tx):
            refresh_report(tx, as_of)
        for table in (
            CRAFTSMAN.history,
            CUSTOMER.history,
            *(entity.pending for entity in ENTITIES),
        ):
            tx.clear(table)
        run_concurrently(
            tx.spark,
            *(partial(_normalise_layout, tx, table) for table in WAREHOUSE_TABLES),
        )

    adopted_names = (f"{table.name}.parquet" for table in WAREHOUSE_TABLES)
    remaining_paths = [
        warehouse.root.resolve(name)
        for name in adopted_names
        if warehouse.root.exists(name)
    ]
    # Hold an empty transaction to block concurrent writes from jobs that share this instance.
    with warehouse.transaction():
        for path in unused_folders(warehouse):
            if owned_folder := next(
                (folder for folder in warehouse.own_writes if folder.holds(path)), None
            ):
                owned_folder.remove(path)
            else:
                remaining_paths.append(path)
    return remaining_paths


def read_physical_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read all of a table's rows from the warehouse's data folder, including earlier versions and corrections."""
    write_ids = warehouse.root.names("data")
    folders = (
        f"data/{write_id}/table={name}"
        for write_id in write_ids
        for name in (table.name, table.corrections.name)
    )
    partition_paths = (
        f"{folder}/{partition}"
        for folder in folders
        for partition in warehouse.root.names(folder)
    )
    return warehouse.snapshot().read_segments(
        table, [Segment(warehouse.root.resolve(path)) for path in partition_paths]
    )


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List the folders not referenced by the latest commit: older versions and orphaned output from failed jobs.

    Before deleting them, make sure that no job is writing and that
    no reader or branch still references an earlier commit.
    """
    root = warehouse.root
    live_paths = {
        segment.path
        for segments in warehouse.snapshot().tables.values()
        for segment in segments
    }
    ancestor_paths = {
        path.rsplit("/", levels)[0] for path in live_paths for levels in (1, 2)
    }

    def find_unreferenced(folder: str) -> Iterator[str]:
        for path in (
            f"{folder}/{name}"
            for name in root.names(folder)
            if not name.startswith(("_", "."))
        ):
            if path in ancestor_paths:
                yield from find_unreferenced(path)
            elif path not in live_paths:
                yield path

    return list(find_unreferenced(root.resolve("data")))


def _with_storage_schema(table: Table) -> Table:
    """Add the file name column for source tables, so that a rewrite preserves each row's lineage."""
    return table.with_file_name() if table.site else table
