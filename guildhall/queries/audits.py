"""Read-only data quality audits of the source sites and the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from guildhall.operators import (
    order_audits,
    report_audits,
    reports,
    source_audits,
    warehouse_audits,
)
from guildhall.operators.frames import union_all
from guildhall.plans import reporting
from guildhall.queries.workspace import AS_OF, reader
from guildhall.sources.scratch import Scratch
from guildhall.sources.warehouse import Warehouse
from guildhall.tables import (
    D_CRAFTSMEN,
    D_CUSTOMERS,
    D_PRODUCTS,
    DIMENSIONS,
    ENTITIES,
    F_ORDERS,
    SITE2_PRODUCTS,
    SOURCES,
)


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: row, null, distinct and blank counts, and maximum length."""
    read_table = reader(spark, data_dir)
    return union_all(
        source_audits.profile_columns(read_table(table), table) for table in SOURCES
    )


def source_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting versions in a primary source, and list the attributes that differ."""
    read_table = reader(spark, data_dir)
    return union_all(
        source_audits.find_key_conflicts(read_table(entity.primary_source), entity)
        for entity in ENTITIES
    )


def site_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches on shared ids per site pair and attribute, and the values a merge overwrites with null."""
    read_table = reader(spark, data_dir)
    return union_all(
        source_audits.count_site_mismatches(read_table, entity) for entity in ENTITIES
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source ids and loaded ids per entity and combination of sites."""
    read_table = reader(spark, data_dir)
    return union_all(
        source_audits.count_site_overlap(read_table, entity) for entity in ENTITIES
    )


def vanished_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows whose id no longer exists in any source. Loads never delete these rows."""
    read_table = reader(spark, data_dir)
    return union_all(
        source_audits.find_keys_missing_from_sources(read_table, entity)
        for entity in ENTITIES
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows last written by each registered load, and flag loads that have none."""
    return warehouse_audits.summarise_load_history(reader(spark, data_dir))


def late_orders_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving orders that each load wrote to months that had already ended."""
    return warehouse_audits.count_late_orders_by_load(reader(spark, data_dir)(F_ORDERS))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find craftsman, customer and product keys that are referenced by orders but missing from the dimensions."""
    read_table = reader(spark, data_dir)
    return union_all(
        order_audits.find_orphan_keys(read_table, dimension) for dimension in DIMENSIONS
    )


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored orders against the report's assumptions, returning one row per order and violated rule."""
    return order_audits.find_rule_violations(reader(spark, data_dir)(F_ORDERS))


def misattributed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose craftsman is null or does not match the product's maker in site 2's catalogue."""
    read_table = reader(spark, data_dir)
    return order_audits.find_misattributed_sales(
        read_table(F_ORDERS), read_table(SITE2_PRODUCTS), read_table(D_PRODUCTS)
    )


def stalled_orders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, percent: int = 99
) -> DataFrame:
    """Find open orders whose age exceeds the given percentile of completion time for their product type."""
    read_table = reader(spark, data_dir)
    return order_audits.find_stalled_orders(
        read_table(F_ORDERS), read_table(D_PRODUCTS), as_of, percent, Scratch(spark)
    )


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals of the orders and sales included in and excluded from the craftsman report."""
    read_table = reader(spark, data_dir)
    return report_audits.reconcile_report(
        read_table(F_ORDERS), read_table(D_CRAFTSMEN), read_table(D_PRODUCTS)
    )


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows that a full rebuild would add, remove or change. Empty if the stored report is up to date."""
    return reporting.check_report(Warehouse(spark, data_dir).snapshot())


def legacy_report_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and metrics that differ between the legacy and current reports, per month."""
    report_args = [
        *map(reader(spark, data_dir), (F_ORDERS, D_CRAFTSMEN, D_CUSTOMERS, D_PRODUCTS)),
        AS_OF,
    ]
    return report_audits.compare_with_legacy_report(
        reports.craftsman_report(*report_args),
        reports.build_distinct_legacy_rows(*report_args),
    )
