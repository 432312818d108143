"""Land a delivery of CSV files in the source tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from guildhall.operators.frames import union_all
from guildhall.operators.landing import (
    summarize_delivered_files,
    extract_file_headers,
    build_file_pattern,
    filter_records_for_tables,
    validate_records,
)
from guildhall.session import run_concurrently
from guildhall.sources.delivery import read_delivery
from guildhall.sources.literals import create_literal_df
from guildhall.sources.warehouse import (
    DEFAULT_PARTITION,
    Segment,
    Transaction,
    Warehouse,
)
from guildhall.tables import ALL_TABLES, LANDING_AUDIT, REJECTED_RECORDS, SOURCES, Table

log = logging.getLogger(__name__)


class DeliveryRefused(RuntimeError):
    """Raised when a delivery has missing files or too many rejected records. No tables are modified."""


def land_delivery(
    warehouse: Warehouse,
    delivery: str,
    tables: Sequence[Table] = SOURCES,
    defaults: Mapping[str, object] | None = None,
    start_afresh: bool = False,
    max_rejected_share: float | None = None,
) -> None:
    """Overwrite the source tables with the delivered data in a single commit.

    `delivery` is a directory or archive of CSV files; see `read_delivery`. Invalid records are written to
    `rejected_records`, and per-table counts are written to `landing_audit` and logged. With `start_afresh`,
    every warehouse table is first recreated empty. With `max_rejected_share`, the whole delivery is rejected
    if any table has no file or its fraction of rejected records exceeds that threshold.
    """
    table_names = [table.name for table in tables]
    with warehouse.transaction() as tx:
        if start_afresh:
            tx.marks.clear()
        for table in ALL_TABLES if start_afresh else tables:
            tx.clear(table)
        tx.clear(REJECTED_RECORDS, table_names)
        records = read_delivery(
            tx.spark, delivery, tx.scratch, build_file_pattern(tables)
        )
        segments = append_records(tx, records, tables, defaults)

        is_target_table = F.col("table_name").isin(table_names)
        other_audit_rows = tx.read(LANDING_AUDIT).filter(~is_target_table)
        tx.replace(
            LANDING_AUDIT,
            other_audit_rows.unionByName(
                _build_audit_counts(tx, records, segments, tables)
            ),
        )
        for counts in sorted(tx.read(LANDING_AUDIT).filter(is_target_table).collect()):
            if max_rejected_share is not None:
                _validate_landing_counts(counts, max_rejected_share)
            log.info("Landed %s: %d files, %d records, %d loaded, %d rejected", *counts)


def append_records(
    tx: Transaction,
    records: DataFrame,
    tables: Sequence[Table],
    defaults: Mapping[str, object] | None = None,
) -> list[Segment]:
    """Parse the records of complete files once, and append each record to its source table or to the quarantine.

    Returns the written segments, all of which can also be read with the quarantine schema.
    """
    defaults = defaults or {}
    if unknown_columns := sorted(
        defaults.keys() - {column for table in tables for column in table.columns}
    ):
        raise ValueError(
            f"Defaults were given for columns that no landed table has: {unknown_columns}"
        )
    headers = tx.scratch.keep(extract_file_headers(records, tables))
    is_valid = F.col("reason").isNull()
    partition_columns = {
        "table": F.when(is_valid, F.col("table_name")).otherwise(REJECTED_RECORDS.name),
        "part": F.when(is_valid, DEFAULT_PARTITION).otherwise(F.col("table_name")),
    }

    def land_table(table: Table) -> list[Segment]:
        return tx.append_placed(
            validate_records(records, headers, table, defaults).withColumns(
                partition_columns
            )
        )

    return list(
        chain.from_iterable(
            run_concurrently(
                tx.spark, *(partial(land_table, table) for table in tables)
            )
        )
    )


def _build_audit_counts(
    tx: Transaction,
    records: DataFrame,
    segments: Sequence[Segment],
    tables: Sequence[Table],
) -> DataFrame:
    """Count delivered and written records independently so that the totals can be reconciled."""
    count_dfs = [
        create_literal_df(
            tx.spark,
            LANDING_AUDIT.types,
            [(table.name, 0, 0, 0, 0) for table in tables],
        ),
        summarize_delivered_files(
            filter_records_for_tables(records, tables), tables
        ).selectExpr("table_name", "1 AS file_count", "record_count AS records_read"),
        tx.read_segments(REJECTED_RECORDS, segments).selectExpr(
            "table_name",
            "int(reason IS NULL) AS rows_loaded",
            "int(reason IS NOT NULL) AS rows_rejected",
        ),
    ]
    sums = (F.sum(name).alias(name) for name in LANDING_AUDIT.columns[1:])
    return union_all(count_dfs).groupBy("table_name").agg(*sums)


def _validate_landing_counts(counts: Row, max_rejected_share: float) -> None:
    if not counts.file_count:
        raise DeliveryRefused(f"The delivery has no file for {counts.table_name}.")
    if counts.rows_rejected > max_rejected_share * counts.records_read:
        raise DeliveryRefused(
            f"{counts.table_name}: {counts.rows_rejected} of {counts.records_read} records are bad."
        )
