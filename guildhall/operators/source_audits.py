"""Audits of the sites' source data: column profiles, conflicting versions and overlap with the warehouse."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.operators.conform import pivot_versions_by_site
from guildhall.operators.frames import TableReader, concat_matching_names, union_all
from guildhall.sources.literals import create_literal_df
from guildhall.tables import EntitySpec, Table


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank count and maximum length for strings.

    The table is scanned once and counted per column and value, so frequent values are pre-aggregated before
    the shuffle and every statistic is derived from those counts.
    """
    text, count = F.col("text"), F.col("count")
    stats = (
        _value_counts(df, table)
        .groupBy("place")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(F.col("is_null"), count)).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.sum(F.when(F.trim(text) == "", count)).alias("blank_count"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        {"place": "int", "column_name": "string", "is_text": "boolean"},
        [
            (index, column, dtype == "string")
            for index, (column, dtype) in enumerate(table.types.items())
        ],
    )
    return column_metadata.join(stats, "place", "left").select(
        F.lit(table.name).alias("table_name"),
        "column_name",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        F.when(F.col("is_text"), F.zeroifnull("blank_count")).alias("blank_count"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def _value_counts(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot and count rows per column index (`place`) and value, with an `is_null` flag and strings in `text`.

    Each data type has its own value column, since casting every id and date to string would cost more than counting.
    """
    non_string_types = sorted(set(table.types.values()) - {"string"})
    value_columns = {"string": "text"} | {
        dtype: f"slot{i}" for i, dtype in enumerate(non_string_types)
    }
    stack_rows = []
    for index, (column, column_type) in enumerate(table.types.items()):
        value_exprs = (
            column if dtype == column_type else f"CAST(NULL AS {dtype})"
            for dtype in value_columns
        )
        stack_rows.append(f"{index}, {column} IS NULL, {', '.join(value_exprs)}")
    names = ["place", "is_null", *value_columns.values()]
    return (
        df.select(
            F.expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})").alias(*names)
        )
        .groupBy(*names)
        .count()
    )


def find_key_conflicts(df: DataFrame, entity: EntitySpec) -> DataFrame:
    """Find keys with multiple distinct versions in a source, and list the attributes that differ."""

    def has_conflict(attribute: str) -> Column:
        is_partially_null = F.count(attribute).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(attribute) != F.max(attribute))

    return (
        df.filter(F.col(entity.key).isNotNull())
        .groupBy(*entity.columns)
        .count()
        .groupBy(F.col(entity.key).alias("entity_id"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            concat_matching_names(
                {name: has_conflict(name) for name in entity.attributes}
            ).alias("differing_columns"),
        )
        .filter(F.col("version_count") > 1)
        .select(F.lit(entity.name).alias("entity"), "*")
    )


def count_site_mismatches(read_table: TableReader, entity: EntitySpec) -> DataFrame:
    """Count shared ids with mismatched values, per site pair and attribute.

    The higher site's entire record takes precedence, including nulls. `blanked_ids` counts the values
    overwritten by those nulls.
    """

    def count_mismatches(attribute: str) -> Column:
        losing_value = F.col("losing")[attribute]
        winning_value = F.col("winning")[attribute]
        return F.struct(
            F.lit(attribute).alias("column_name"),
            F.count("*").alias("shared_ids"),
            F.count_if(~losing_value.eqNullSafe(winning_value)).alias("differing_ids"),
            F.count_if(losing_value.isNotNull() & winning_value.isNull()).alias(
                "blanked_ids"
            ),
        )

    pairs = [
        f"{low}, {high}, site{low}, site{high}"
        for low, high in combinations(entity.sites, 2)
    ]
    return (
        pivot_versions_by_site(read_table, entity)
        .selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (losing_site, winning_site, losing, winning)"
        )
        .filter(F.isnotnull("losing") & F.isnotnull("winning"))
        .groupBy("losing_site", "winning_site")
        .agg(F.array(*map(count_mismatches, entity.attributes)).alias("counts"))
        .select(
            F.lit(entity.name).alias("entity"),
            "losing_site",
            "winning_site",
            F.inline("counts"),
        )
    )


def _source_ids(read_table: TableReader, entity: EntitySpec) -> DataFrame:
    """Return the distinct source ids, each with its `sites` as a comma-separated string such as '1,3'."""
    return (
        union_all(
            read_table(source).select(entity.key, F.lit(source.site).alias("site"))
            for source in entity.sources
        )
        .filter(F.col(entity.key).isNotNull())
        .groupBy(entity.key)
        .agg(
            concat_matching_names(
                {str(site): F.bool_or(F.col("site") == site) for site in entity.sites}
            ).alias("sites")
        )
    )


def count_site_overlap(read_table: TableReader, entity: EntitySpec) -> DataFrame:
    """Count the ids in each combination of sites, and how many of them are in the warehouse."""
    stored_keys = read_table(entity.table).select(
        entity.key, F.lit(True).alias("stored")
    )
    return (
        _source_ids(read_table, entity)
        .join(stored_keys, entity.key, "left")
        .groupBy("sites")
        .agg(F.count("*").alias("id_count"), F.count("stored").alias("stored_count"))
        .select(F.lit(entity.name).alias("entity"), "*")
    )


def find_keys_missing_from_sources(
    read_table: TableReader, entity: EntitySpec
) -> DataFrame:
    """Find warehouse rows whose key no longer exists in any source."""
    return (
        read_table(entity.table)
        .join(_source_ids(read_table, entity), entity.key, "left_anti")
        .select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).alias("entity_id"),
            "load_dttm",
        )
    )
