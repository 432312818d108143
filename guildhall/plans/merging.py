"""Find the existing rows affected by a load and replace them at a cost proportional to the size of the change."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.operators.changes import MOST_KEYS_TO_BROADCAST, narrowed_to
from guildhall.operators.frames import union_all
from guildhall.sources.warehouse import (
    Snapshot,
    Transaction,
    resolve_corrections,
    rebalance_for_write,
    in_partitions,
    with_partition_columns,
    count_rows_per_partition,
)
from guildhall.tables import EntitySpec, Table

# Sources up to this fraction of the target table's size are worth reading twice to avoid shuffling the table.
SMALL_DELIVERY = 0.1
# Corrections slow down every read, so allow only one per this many table bytes: a few per hundred rows.
TABLE_BYTES_PER_CORRECTION = 300


def read_merge_candidates(
    snapshot: Snapshot, entity: EntitySpec, sources: Sequence[Table]
) -> DataFrame:
    """Read a superset of the existing rows that match the source keys, pruning to keep small deliveries cheap."""
    existing = snapshot.read(entity.table)
    if sum(map(snapshot.size, sources)) > SMALL_DELIVERY * snapshot.size(entity.table):
        return existing
    return narrowed_to(
        existing,
        union_all(snapshot.read(source).select(entity.key) for source in sources),
        entity.key,
    )


def replace_rows(
    tx: Transaction,
    table: Table,
    outdated: DataFrame,
    replacements: DataFrame,
    partition_counts: Mapping[str, int],
) -> None:
    """Delete the rows whose keys are in `outdated` and insert `replacements`, whose keys must be a subset of those.

    `partition_counts` is the result of `count_rows_per_partition` for the outdated rows. Changes that are small
    relative to the table are only appended to its corrections (merge-on-read), so the cost scales with the change.
    Once the corrections exceed the threshold, the affected partitions are rewritten.
    """
    if not partition_counts:
        return
    correction_count = last_correction_no = 0
    if tx.has_corrections(table):
        correction_count, last_correction_no = (
            tx.read(table.corrections).agg(F.count("*"), F.max("correction_no")).first()
        )
    delete_keys = outdated.select(
        *dict.fromkeys([*table.key, table.partition_by or table.key[0]])
    )
    deletes = delete_keys.withColumns(
        {"correction_no": F.lit(last_correction_no + 1), "removed": F.lit(True)}
    )
    inserts = replacements.select(*table.columns).withColumns(
        {"correction_no": F.lit(last_correction_no + 2), "removed": F.lit(False)}
    )
    estimated_total = correction_count + 2 * sum(partition_counts.values())
    if (
        estimated_total <= MOST_KEYS_TO_BROADCAST
        and estimated_total * TABLE_BYTES_PER_CORRECTION <= tx.size(table)
    ):
        tx.append(table.corrections, union_all([deletes, inserts]).hint("rebalance"))
    elif correction_count:
        _apply_corrections(
            tx, table, union_all([tx.read(table.corrections), deletes, inserts])
        )
    else:
        _rewrite_partitions(tx, table, outdated, replacements, partition_counts)


def remove_rows(tx: Transaction, table: Table, rows: DataFrame) -> None:
    """Delete rows from a table's base files. A tombstone in the corrections would hide later rows with the same key."""
    if partition_counts := count_rows_per_partition(table, rows):
        merge_corrections(tx, table)
        _rewrite_partitions(tx, table, rows, rows.limit(0), partition_counts)


def merge_corrections(tx: Transaction, table: Table) -> None:
    """Merge a table's corrections into its base files without changing its logical contents."""
    if tx.has_corrections(table):
        _apply_corrections(tx, table, tx.read(table.corrections))


def replace_partitions(
    tx: Transaction, table: Table, rows: DataFrame, partitions: Collection[str]
) -> None:
    """Overwrite partitions with `rows` and drop their corrections. The table's key must determine the partition."""
    if tx.has_corrections(table):
        tx.replace(
            table.corrections,
            tx.read(table.corrections).filter(~in_partitions(table, partitions)),
        )
    tx.replace(table, rows, partitions)


def merge_changes(tx: Transaction, table: Table, changes: DataFrame) -> None:
    """Upsert changes into a keyed table. Each change holds the new version of a row and its `previous` version.

    An order that moves to another month is removed from its old partition. Rows with a new key are simply appended.
    """
    updates = changes.filter(F.isnotnull("previous"))
    outdated = updates.select("previous.*")
    replace_rows(
        tx, table, outdated, updates, count_rows_per_partition(table, outdated)
    )
    tx.append(table, changes.filter(F.isnull("previous")))


def _apply_corrections(tx: Transaction, table: Table, corrections: DataFrame) -> None:
    outdated = corrections.filter("removed")
    tx.clear(table.corrections)
    _rewrite_partitions(
        tx,
        table,
        outdated,
        resolve_corrections(table, corrections),
        count_rows_per_partition(table, outdated),
    )


def _rewrite_partitions(
    tx: Transaction,
    table: Table,
    outdated: DataFrame,
    replacements: DataFrame,
    partition_counts: Mapping[str, int],
) -> None:
    """Rewrite the affected partitions, broadcasting small sets of outdated keys to avoid shuffling unchanged rows."""
    keys = outdated.select(*table.key)
    can_broadcast = sum(partition_counts.values()) <= MOST_KEYS_TO_BROADCAST
    unchanged = with_partition_columns(
        table,
        tx.read(table, partition_counts).join(
            F.broadcast(keys) if can_broadcast else keys, keys.columns, "left_anti"
        ),
    )
    if can_broadcast and tx.is_laid_out(table, partition_counts):
        merged = unchanged.unionByName(
            rebalance_for_write(table, with_partition_columns(table, replacements))
        )
    else:
        merged = rebalance_for_write(
            table, unchanged.unionByName(with_partition_columns(table, replacements))
        )
    tx.clear(table, partition_counts)
    tx.append_placed(merged)
