"""Change data capture: compare incoming rows, one per id, with the stored rows.

Attributes are compared with null-safe equality rather than through a hash, which could collide. Join keys
are unique on both sides of every join, so there is no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.operators.conform import deduplicate_entity
from guildhall.operators.frames import concat_matching_names, union_all
from guildhall.tables import ORDER, EntitySpec

# A million keys produce a broadcast hash table of at most about 100 MB.
MOST_KEYS_TO_BROADCAST = 1_000_000
# A lookup splits its ids into this many range filters, unless they span no more than one file's worth of ids.
NUM_ID_RANGES = 16
IDS_PER_FILE = 1_000_000


def find_new_rows(
    source: DataFrame, stored: DataFrame, entity: EntitySpec
) -> DataFrame:
    """Return the greatest version of each id in `source` but not in `stored`. Reads only the keys of `stored`."""
    return deduplicate_entity(source, entity).join(
        stored.select(entity.key), entity.key, "left_anti"
    )


def narrowed_to(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Prefilter `rows` by `ids` without shuffling `rows`. The result may still contain other ids.

    Ids increase over time, so Parquet statistics let lookups of recent ids skip old files. Using several ranges
    prevents a few very old ids from forcing a scan of everything in between. If the ids are few enough to
    broadcast, a semi join also removes all non-matching rows.
    """
    id_count, min_id, max_id = ids.agg(F.count(key), F.min(key), F.max(key)).first()
    id_ranges = [(min_id, max_id)] if id_count else []
    if id_count and max_id - min_id > IDS_PER_FILE:
        bucket = F.expr(f"{key} DIV {(max_id - min_id) // NUM_ID_RANGES + 1}").alias(
            "slot"
        )
        id_ranges = (
            ids.filter(F.isnotnull(key))
            .groupBy(bucket)
            .agg(F.min(key), F.max(key))
            .drop("slot")
            .collect()
        )
    in_range = rows.filter(
        " OR ".join(f"{key} >= {low}L AND {key} <= {high}L" for low, high in id_ranges)
        or "false"
    )
    if id_count > MOST_KEYS_TO_BROADCAST:
        return in_range
    return in_range.join(F.broadcast(ids.select(key)), key, "left_semi")


def with_previous(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Add a `previous` struct column holding the stored row, or null if the id is new."""
    return incoming.join(
        stored.select(key, F.struct(*stored.columns).alias("previous")), key, "left"
    )


def is_new_or_changed(attributes: Sequence[str]) -> Column:
    """Return whether a row has no `previous` version or differs from it in any of `attributes`."""
    return F.isnull("previous") | ~F.struct(*attributes).eqNullSafe(
        _previous_struct(attributes)
    )


def find_changed_rows(
    incoming: DataFrame, stored: DataFrame, entity: EntitySpec
) -> DataFrame:
    """Return the incoming rows that are new or differ from the stored row, each with its `previous` version."""
    joined = with_previous(incoming.select(*entity.columns), stored, entity.key)
    return joined.filter(is_new_or_changed(entity.attributes))


def find_newer_states(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming order states that are new or supersede the stored one, each with its `previous` state."""
    ranking_columns = ["changed_at", *ORDER.attributes]
    is_newer = F.struct(*ranking_columns) > _previous_struct(ranking_columns)
    return with_previous(incoming, stored, ORDER.key).filter(
        F.isnull("previous") | is_newer
    )


def classify_changes(
    incoming: DataFrame, stored: DataFrame, entity: EntitySpec
) -> DataFrame:
    """Classify each incoming id as 'new', 'changed' or 'same', and list its changed attributes."""
    is_new = F.col("previous").isNull()
    changed_columns = concat_matching_names(
        {attribute: _is_changed(attribute) for attribute in entity.attributes}
    )
    change_type = (
        F.when(is_new, "new")
        .when(F.col("changed_columns") == "", "same")
        .otherwise("changed")
    )
    return (
        with_previous(
            incoming.select(*entity.columns), stored.select(*entity.columns), entity.key
        )
        .withColumn("changed_columns", F.when(is_new, "").otherwise(changed_columns))
        .select(entity.key, change_type.alias("change_type"), "changed_columns")
    )


def diff_attributes(
    incoming: DataFrame, stored: DataFrame, entity: EntitySpec
) -> DataFrame:
    """Return one row per stored attribute that `incoming` would change, with the old and new values as strings."""
    attribute_diffs = (
        F.struct(
            F.lit(attribute).alias("column_name"),
            F.col(f"previous.{attribute}").cast("string").alias("old_value"),
            F.col(attribute).cast("string").alias("new_value"),
        )
        for attribute in entity.attributes
    )
    return (
        find_changed_rows(incoming, stored.select(*entity.columns), entity)
        .filter(F.col("previous").isNotNull())
        .select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).alias("entity_id"),
            F.inline(F.array(*attribute_diffs)),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def build_version_history(current: DataFrame, history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 view: each version is valid from the load that wrote it until the load that replaced it.

    `history` is the entity's history table. The current version has a null `valid_to`. Each change stores
    the version that it replaced, so no join or sort is needed.
    """
    superseded = history.filter(F.isnotnull("previous")).select(
        "previous.*", F.col("load_dttm").alias("valid_to")
    )
    return union_all([current, superseded]).withColumnRenamed("load_dttm", "valid_from")


def _previous_struct(columns: Sequence[str]) -> Column:
    return F.struct(*(f"previous.{column}" for column in columns))


def _is_changed(attribute: str) -> Column:
    return ~F.col(attribute).eqNullSafe(F.col(f"previous.{attribute}"))
