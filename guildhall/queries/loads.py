"""Insert-only load queries: single-table loads, the full pipeline, and recovery and maintenance scenarios."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.dates import timestamp_ntz_literal
from guildhall.operators.warehouse_audits import (
    count_distinct_keys,
    compute_table_stats,
    compare_row_counts,
)
from guildhall.plans import loading, maintenance, register
from guildhall.plans.landing import land_delivery
from guildhall.plans.quarantine import (
    quarantine_null_keys,
    summarise_null_key_quarantine,
)
from guildhall.queries.workspace import (
    AS_OF,
    LOAD_TIME,
    NEXT_LOAD_TIME,
    get_delivery_path,
    create_empty_warehouse,
    create_working_copy,
)
from guildhall.sources.literals import create_literal_df
from guildhall.sources.warehouse import Warehouse
from guildhall.tables import (
    CRAFTSMAN,
    CRAFTSMAN_REPORT,
    CUSTOMER,
    ENTITIES,
    LOAD_REGISTER,
    ORDER,
    PRODUCT,
    WAREHOUSE_TABLES,
    EntitySpec,
)

ROLLBACK_SINCE = datetime(2023, 11, 1)


def open_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a load on each of two consecutive days and return the load register."""
    warehouse = create_working_copy(spark, data_dir)
    for load_time in (LOAD_TIME, NEXT_LOAD_TIME):
        with warehouse.transaction() as tx:
            register.open_load(tx, load_time)
    return warehouse.read(LOAD_REGISTER)


def load_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new craftsmen from site 3 and return the craftsman dimension."""
    return _insert_and_read(spark, data_dir, CRAFTSMAN)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers from site 3 and return the customer dimension."""
    return _insert_and_read(spark, data_dir, CUSTOMER)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products from site 2 and return the product dimension."""
    return _insert_and_read(spark, data_dir, PRODUCT)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new orders from site 2, regardless of age or data quality, and return the order fact table."""
    return _insert_and_read(spark, data_dir, ORDER)


def null_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orders with a null key from all three sites and return each distinct row with its count."""
    with create_working_copy(spark, data_dir).transaction() as tx:
        quarantine_null_keys(tx, ORDER, ORDER.sources)
    return summarise_null_key_quarantine(tx, ORDER)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = LOAD_TIME,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the insert-only load for all entities and return the rebuilt craftsman report."""
    warehouse = create_working_copy(spark, data_dir)
    loading.load_warehouse(warehouse, load_time, as_of)
    return warehouse.read(CRAFTSMAN_REPORT)


def files_to_report(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = LOAD_TIME,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load the delivery files into an empty warehouse and return its craftsman report."""
    return loading.build_report_from_files(
        create_empty_warehouse(spark), get_delivery_path(data_dir), load_time, as_of
    )


def successive_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, overwrite the sources with the delivery, and load again. Return row counts per load and table."""
    warehouse = create_working_copy(spark, data_dir)

    def load_and_count(load_time: datetime) -> DataFrame:
        before = warehouse.snapshot()
        load = loading.load_warehouse(warehouse, load_time, as_of=None)
        return compare_row_counts(
            before.read,
            warehouse.snapshot().read,
            [entity.table for entity in ENTITIES],
        ).select(
            F.lit(load.id).cast("bigint").alias("load_id"),
            "table_name",
            timestamp_ntz_literal(load.time).alias("load_dttm"),
            "rows_added",
            "rows_after",
        )

    first_counts_df = load_and_count(LOAD_TIME)
    land_delivery(
        warehouse,
        get_delivery_path(data_dir),
        [entity.primary_source for entity in ENTITIES],
    )
    return first_counts_df.unionByName(load_and_count(NEXT_LOAD_TIME))


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, resume it, and return row and distinct key counts per table.

    The load is interrupted with its dimensions committed and its new orders written but uncommitted. The
    restart receives only a later load time and the warehouse path, and recovers the open load from storage.
    """
    interrupted_warehouse = create_working_copy(spark, data_dir)
    before = interrupted_warehouse.snapshot()
    loading.start_or_resume_load(interrupted_warehouse, LOAD_TIME)
    loading.load_dimensions(interrupted_warehouse)
    with suppress(InterruptedError), interrupted_warehouse.transaction() as tx:
        loading.insert_new_rows(tx, ORDER)
        raise InterruptedError("Stopped by the recovery drill.")

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root.path)
    loading.load_warehouse(resumed_warehouse, NEXT_LOAD_TIME, AS_OF)
    after = resumed_warehouse.snapshot()
    row_counts_df = compare_row_counts(before.read, after.read, WAREHOUSE_TABLES)
    return row_counts_df.join(
        count_distinct_keys(after.read, WAREHOUSE_TABLES), "table_name"
    )


def erase_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the warehouse. Return each table's truncation order, before/after row counts and column count."""
    warehouse = create_working_copy(spark, data_dir)
    before = warehouse.snapshot()
    maintenance.truncate_warehouse(warehouse)
    after = warehouse.snapshot()
    table_metadata_df = create_literal_df(
        spark,
        {"table_name": "string", "erase_order": "int", "column_count": "int"},
        [
            (table.name, position, len(after.read(table).columns))
            for position, table in enumerate(WAREHOUSE_TABLES, 1)
        ],
    )
    return table_metadata_df.join(
        compare_row_counts(before.read, after.read, WAREHOUSE_TABLES), "table_name"
    ).select("table_name", "erase_order", "rows_before", "rows_after", "column_count")


def erase_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the warehouse. Return each table's row count, ID range and earliest load time."""
    warehouse = create_working_copy(spark, data_dir)
    maintenance.truncate_warehouse(warehouse)
    loading.load_warehouse(warehouse, LOAD_TIME, AS_OF)
    return compute_table_stats(warehouse.snapshot().read, WAREHOUSE_TABLES)


def withdraw_loads(
    spark: SparkSession,
    data_dir: str,
    since: datetime = ROLLBACK_SINCE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Roll back all loads at or after `since` and return the resulting craftsman report."""
    warehouse = create_working_copy(spark, data_dir)
    maintenance.roll_back_loads(warehouse, since, as_of)
    return warehouse.read(CRAFTSMAN_REPORT)


def _insert_and_read(
    spark: SparkSession, data_dir: str, entity: EntitySpec
) -> DataFrame:
    warehouse = create_working_copy(spark, data_dir)
    with warehouse.transaction() as tx, register.one_load(tx, LOAD_TIME):
        loading.insert_new_rows(tx, entity)
    return warehouse.read(entity.table)
