"""Quarantine source rows with a null key. They never match an existing row, so every load would reinsert them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.operators.conform import find_null_key_rows, sum_null_key_counts
from guildhall.operators.frames import union_all
from guildhall.sources.warehouse import Snapshot, Transaction
from guildhall.tables import EntitySpec, Table


def quarantine_null_keys(
    tx: Transaction, entity: EntitySpec, sources: Sequence[Table]
) -> None:
    """Append null-key source rows to the quarantine, excluding those already quarantined.

    This is idempotent, and rows from earlier deliveries are retained after their source table is overwritten.
    """
    null_key_dfs = [
        find_null_key_rows(tx.read(source), entity, source.name) for source in sources
    ]
    negated_existing = tx.read(entity.null_keys).withColumn(
        "row_count", -F.col("row_count")
    )
    tx.append(
        entity.null_keys,
        sum_null_key_counts(
            union_all([*null_key_dfs, negated_existing]), entity
        ).filter(F.col("row_count") > 0),
    )


def summarise_null_key_quarantine(snapshot: Snapshot, entity: EntitySpec) -> DataFrame:
    """Return the quarantined `row_count` per source table and combination of attributes."""
    return sum_null_key_counts(snapshot.read(entity.null_keys), entity)
