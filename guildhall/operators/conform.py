"""Deduplicate the sites' rows and resolve conflicts to produce one version per id.

Versions are compared lexicographically: the first differing attribute determines which is *greater*. Nulls
sort first and strings compare by code point. The version is selected with an aggregate, so duplicates of a
hot key are reduced map-side before the shuffle and the result does not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.orders import normalize_status
from guildhall.operators.frames import TableReader, union_all
from guildhall.tables import DIMENSIONS, ORDER, SITE1_WIDE, EntitySpec


def _top_row_per_key(
    df: DataFrame, key: str, ranking_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    top_rows = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*ranking_columns)).alias("winner"), *extra_aggs)
    )
    return top_rows.select(key, "winner.*", *top_rows.columns[2:])


def deduplicate_entity(df: DataFrame, entity: EntitySpec) -> DataFrame:
    """Select the entity's columns from any source that has them, keeping the greatest version per non-null id."""
    return _top_row_per_key(df, entity.key, entity.attributes)


def get_latest_states(change_log: DataFrame) -> DataFrame:
    """Return the latest state of each order by `changed_at`, breaking ties by greatest version."""
    return _top_row_per_key(
        change_log, ORDER.key, ["changed_at", *ORDER.attributes]
    ).select(*ORDER.columns, "changed_at")


def conform_entity(read_table: TableReader, entity: EntitySpec) -> DataFrame:
    """Select one whole row per id across all sites, with its source `site` and the id's `site_count`.

    Rows are ranked by highest site number, then latest `changed_at` where a site records one, then greatest
    version. Order statuses are normalized before versions are compared.
    """
    df, ranking_columns = _union_site_rows(read_table, entity)
    site_count = F.bit_count(F.bit_or(F.expr("shiftleft(1, site)"))).alias("site_count")
    return _top_row_per_key(
        df, entity.key, ["site", *ranking_columns], site_count
    ).select(*entity.columns, "site", "site_count")


def pivot_versions_by_site(read_table: TableReader, entity: EntitySpec) -> DataFrame:
    """Return one row per id with each site's top-ranked version as a `site<n>` struct, or null if it has none."""
    df, ranking_columns = _union_site_rows(read_table, entity)
    versions = (
        F.max(F.when(F.col("site") == site, F.struct(*ranking_columns))).alias(
            f"site{site}"
        )
        for site in entity.sites
    )
    return df.filter(F.isnotnull(entity.key)).groupBy(entity.key).agg(*versions)


def _union_site_rows(
    read_table: TableReader, entity: EntitySpec
) -> tuple[DataFrame, list[str]]:
    """Return the entity's rows from all sites, tagged with `site`, and the columns that rank them within a site."""
    df = union_all(
        read_table(source).select(
            *(
                column
                for column in (*entity.columns, "changed_at")
                if column in source.types
            ),
            F.lit(source.site).alias("site"),
        )
        for source in entity.sources
    )
    if entity is ORDER:
        df = df.withColumn("order_status", normalize_status())
    return df, [
        column for column in ("changed_at", *entity.attributes) if column in df.columns
    ]


def find_null_key_rows(
    df: DataFrame, entity: EntitySpec, source_name: str
) -> DataFrame:
    """Return the source rows with a null entity key, unaggregated, in the `EntitySpec.null_keys` schema."""
    return df.filter(F.col(entity.key).isNull()).select(
        F.lit(source_name).alias("source_table"),
        *entity.attributes,
        F.lit(1).alias("row_count"),
    )


def sum_null_key_counts(null_key_rows: DataFrame, entity: EntitySpec) -> DataFrame:
    """Sum `row_count` over duplicate rows in the `EntitySpec.null_keys` schema."""
    return null_key_rows.groupBy("source_table", *entity.attributes).agg(
        F.sum("row_count").alias("row_count")
    )


def denormalize_site1(read_table: TableReader) -> DataFrame:
    """Join site 1's four entity tables back into a wide table with one row per order."""
    wide_df = read_table(ORDER.site1_table)
    for dimension in DIMENSIONS:
        wide_df = wide_df.join(read_table(dimension.site1_table), dimension.key, "left")
    return wide_df.select(*SITE1_WIDE.columns)
