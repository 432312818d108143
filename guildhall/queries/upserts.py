"""Change data capture and upsert queries that preview or apply the next incremental load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from guildhall.operators import changes, staleness
from guildhall.operators.conform import conform_entity
from guildhall.operators.frames import TableReader, union_all
from guildhall.plans import syncing
from guildhall.plans.register import one_load
from guildhall.queries.workspace import AS_OF, LOAD_TIME, reader, create_working_copy
from guildhall.session import run_concurrently
from guildhall.sources.scratch import Scratch
from guildhall.sources.warehouse import Snapshot
from guildhall.tables import (
    CRAFTSMAN,
    CRAFTSMAN_REPORT,
    CUSTOMER,
    D_CRAFTSMEN,
    D_CUSTOMERS,
    D_PRODUCTS,
    DIMENSIONS,
    ENTITIES,
    F_ORDERS,
    ORDER,
    PRODUCT,
    EntitySpec,
)


def classify_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming orders as new, changed or unchanged against the fact table, and report what changed."""
    read = reader(spark, data_dir)
    return changes.classify_changes(conform_entity(read, ORDER), read(F_ORDERS), ORDER)


def dimension_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each dimension attribute that the next upsert would overwrite."""
    read = reader(spark, data_dir)
    return union_all(
        changes.diff_attributes(
            conform_entity(read, dimension), read(dimension.table), dimension
        )
        for dimension in DIMENSIONS
    )


def affected_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (craftsman, month) pairs that the next upsert would invalidate and the entities responsible."""
    read = reader(spark, data_dir)
    changes_by_entity = _compute_incoming_changes(spark, read, ENTITIES)
    orders_df = staleness.apply_changes(read(F_ORDERS), changes_by_entity[ORDER], ORDER)
    return staleness.get_stale_months(orders_df, changes_by_entity).drop("month")


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (craftsman, month) pairs whose orders or sales the next upsert would add, remove or change."""
    read = reader(spark, data_dir)
    entities = (ORDER, CRAFTSMAN, PRODUCT)
    changes_by_entity = _compute_incoming_changes(spark, read, entities)
    old_dfs = [read(entity.table) for entity in entities]
    new_dfs = [
        staleness.apply_changes(df, changes_by_entity[entity], entity)
        for entity, df in zip(entities, old_dfs)
    ]
    return staleness.find_restated_metrics(
        staleness.compute_key_metrics(*old_dfs), staleness.compute_key_metrics(*new_dfs)
    )


def upsert_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert craftsmen from all sites and return the craftsman dimension."""
    return _upsert_and_snapshot(spark, data_dir, CRAFTSMAN).read(D_CRAFTSMEN)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from all sites and return the customer dimension."""
    return _upsert_and_snapshot(spark, data_dir, CUSTOMER).read(D_CUSTOMERS)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new products and price, type, name and description changes, and return the product dimension."""
    return _upsert_and_snapshot(spark, data_dir, PRODUCT).read(D_PRODUCTS)


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products and return their price history: every version with its validity period."""
    snapshot = _upsert_and_snapshot(spark, data_dir, PRODUCT)
    return changes.build_version_history(
        snapshot.read(D_PRODUCTS), snapshot.read(PRODUCT.history)
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new orders, status changes and corrections from all sites and return the order fact table."""
    return _upsert_and_snapshot(spark, data_dir, ORDER).read(F_ORDERS)


def upsert_orders_since_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Apply only site 3 log entries received since the last registered load and return the order fact table."""
    warehouse = create_working_copy(spark, data_dir)
    syncing.apply_order_log(warehouse, load_time)
    return warehouse.read(F_ORDERS)


def sync_warehouse(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = LOAD_TIME,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the incremental upsert for all sites and return the refreshed craftsman report."""
    warehouse = create_working_copy(spark, data_dir)
    syncing.sync_warehouse(warehouse, load_time, as_of)
    return warehouse.read(CRAFTSMAN_REPORT)


def _upsert_and_snapshot(
    spark: SparkSession, data_dir: str, entity: EntitySpec
) -> Snapshot:
    warehouse = create_working_copy(spark, data_dir)
    with warehouse.transaction() as tx, one_load(tx, LOAD_TIME):
        syncing.upsert_from_sites(tx, entity)
    return warehouse.snapshot()


def _compute_incoming_changes(
    spark: SparkSession, read: TableReader, entities: Sequence[EntitySpec]
) -> dict[EntitySpec, DataFrame]:
    materialize = Scratch(spark).keep
    changed_dfs = (
        changes.find_changed_rows(
            conform_entity(read, entity), read(entity.table), entity
        )
        for entity in entities
    )
    return dict(
        zip(
            entities,
            run_concurrently(spark, *(partial(materialize, df) for df in changed_dfs)),
        )
    )
