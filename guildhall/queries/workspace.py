"""Input helpers and default timestamps for queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from guildhall.operators.frames import TableReader
from guildhall.sources.scratch import Scratch
from guildhall.sources.warehouse import Warehouse
from guildhall.tables import Table

LOAD_TIME = datetime(2024, 1, 1)
NEXT_LOAD_TIME = datetime(2024, 1, 2)
AS_OF = date(2024, 1, 1)


def reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a reader for a consistent snapshot of the tables under `data_dir`."""
    return Warehouse(spark, data_dir).snapshot().read


def create_working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a writable branch of the tables under `data_dir`."""
    return Warehouse(spark, data_dir).branch(Scratch(spark).new_path())


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.create(spark, Scratch(spark).new_path())


def get_delivery_path(data_dir: str) -> str:
    """Return the path of the archived CSV delivery stored alongside the tables."""
    return f"{data_dir}/landing_records.parquet"


def get_feed_path(data_dir: str, table: Table) -> str:
    """Return the path of a source table's plain Parquet files, for use as a streaming source."""
    return f"{data_dir}/{table.name}.parquet"
