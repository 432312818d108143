"""Conform the three sites' schemas, deduplicate by key, and resolve customer accounts to one ID per buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildhall.functions.orders import normalize_status
from guildhall.operators.accounts import link_accounts
from guildhall.operators.conform import conform_entity, denormalize_site1
from guildhall.operators.frames import union_all
from guildhall.operators.status_log import (
    build_order_milestones,
    summarise_status_transitions,
    build_status_periods,
)
from guildhall.plans.loading import split_site1
from guildhall.queries.workspace import reader, create_working_copy
from guildhall.sources.scratch import Scratch
from guildhall.tables import CRAFTSMAN, CUSTOMER, ORDER, PRODUCT, SITE3_ORDER_LOG


def split_wide_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize site 1's wide table into four stored entity tables and return them rejoined, one row per order."""
    with create_working_copy(spark, data_dir).transaction() as tx:
        split_site1(tx)
    return denormalize_site1(tx.read)


def conform_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per craftsman, with its source site and distinct site count."""
    return conform_entity(reader(spark, data_dir), CRAFTSMAN)


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per customer, with its source site and distinct site count."""
    return conform_entity(reader(spark, data_dir), CUSTOMER)


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per product, with its source site and distinct site count."""
    return conform_entity(reader(spark, data_dir), PRODUCT)


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each order across all sites, with its status normalized."""
    return conform_entity(reader(spark, data_dir), ORDER)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status periods of each site 3 order, reconstructing the history that upserts overwrite."""
    return build_status_periods(reader(spark, data_dir)(SITE3_ORDER_LOG))


def order_status_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise site 3 status transitions by month: count, median duration and whether the transition is expected.

    Statuses are normalized first, so spelling variants count as the same status.
    """
    log_df = reader(spark, data_dir)(SITE3_ORDER_LOG).withColumn(
        "order_status", normalize_status()
    )
    return summarise_status_transitions(
        Scratch(spark).keep(build_status_periods(log_df))
    )


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each site 3 order first reached each status, with waiting, production and shipping durations."""
    return build_order_milestones(reader(spark, data_dir)(SITE3_ORDER_LOG))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts from all sites to buyer IDs by matching transitively on email, or on name and birthday."""
    read = reader(spark, data_dir)
    accounts_df = union_all(
        read(source).select(*CUSTOMER.columns) for source in CUSTOMER.sources
    )
    return link_accounts(accounts_df, Scratch(spark))
