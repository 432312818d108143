"""Validate a delivery of CSV files and ingest it into the source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from guildhall.operators import landing
from guildhall.plans.landing import land_delivery
from guildhall.queries.workspace import get_delivery_path, create_empty_warehouse
from guildhall.sources.delivery import read_delivery
from guildhall.sources.scratch import Scratch
from guildhall.tables import (
    LANDING_AUDIT,
    REJECTED_RECORDS,
    SITE2_ORDERS,
    SITE2_PRODUCTS,
    SITE3_CUSTOMERS,
    Table,
)

CUSTOMER_DEFAULTS = {"customer_name": "unknown", "customer_address": "unknown"}


def resolve_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map delivered files to source tables, including unmatched files and tables with no files."""
    return landing.resolve_files(
        read_delivery(spark, get_delivery_path(data_dir), Scratch(spark))
    )


def check_landing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header for missing, unknown or reordered columns."""
    records_df = read_delivery(spark, get_delivery_path(data_dir), Scratch(spark))
    return landing.check_headers(landing.extract_file_headers(records_df))


def land_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full delivery into new tables and return per-table file, read, loaded and rejected counts."""
    warehouse = create_empty_warehouse(spark)
    land_delivery(warehouse, get_delivery_path(data_dir), start_afresh=True)
    return warehouse.read(LANDING_AUDIT)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full delivery and return each rejected record with its location and rejection reason."""
    warehouse = create_empty_warehouse(spark)
    land_delivery(warehouse, get_delivery_path(data_dir))
    return warehouse.read(REJECTED_RECORDS)


def land_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload site 2's order table from its files and return it with each row's source file name."""
    return _land_table(spark, data_dir, SITE2_ORDERS)


def land_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload site 2's product table from its files, preserving exact prices and descriptions."""
    return _land_table(spark, data_dir, SITE2_PRODUCTS)


def land_customers_with_defaults(
    spark: SparkSession,
    data_dir: str,
    defaults: Mapping[str, object] = CUSTOMER_DEFAULTS,
) -> DataFrame:
    """Reload site 3's customer table from its files, filling empty and missing fields from `defaults`."""
    return _land_table(spark, data_dir, SITE3_CUSTOMERS, defaults)


def _land_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    land_delivery(warehouse, get_delivery_path(data_dir), [table], defaults)
    return warehouse.read(table.with_file_name())
