"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from guildhall.sources.warehouse import Warehouse
from guildhall.tables import BASE_TABLES, LOAD_REGISTER, WAREHOUSE_TABLES, Table

EARLIER = datetime(2023, 11, 27, 3, 16, 3, 418714)
NOW = datetime(2024, 1, 1)
LATER = datetime(2024, 1, 2)
TODAY = NOW.date()

LANDING_RECORDS = Table(
    "landing_records",
    {"file_name": "string", "record_no": "bigint", "record_text": "string"},
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def write_table(path: Path, table: Table, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file. Missing columns are null; columns outside the schema are dropped."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, **rows_by_table: Sequence[Mapping]) -> str:
    for table in (*BASE_TABLES, LOAD_REGISTER, LANDING_RECORDS):
        write_table(
            output_dir / f"{table.name}.parquet",
            table,
            rows_by_table.pop(table.name, []),
        )
    assert not rows_by_table, f"No such tables: {list(rows_by_table)}"
    return str(output_dir)


def parse_date(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def make_order(
    order_id, created="2023-03-01", status="created", completed=None, **overrides
) -> dict:
    return {
        "order_id": order_id,
        "product_id": 1,
        "craftsman_id": 1,
        "customer_id": 1,
        "order_created_date": parse_date(created),
        "order_completion_date": parse_date(completed),
        "order_status": status,
        "load_dttm": EARLIER,
    } | overrides


def make_log_entry(
    order_id, changed, status="created", received=None, **overrides
) -> dict:
    timestamps = {
        "changed_at": datetime.fromisoformat(changed),
        "received_at": datetime.fromisoformat(received or changed),
    }
    return make_order(order_id, status=status, **overrides) | timestamps


def make_product(product_id, price="10.00", kind="toys", **overrides) -> dict:
    price = Decimal(price) if price else None
    return {
        "product_id": product_id,
        "product_price": price,
        "product_type": kind,
        "load_dttm": EARLIER,
    } | overrides


def make_craftsman(craftsman_id, name="maker", **overrides) -> dict:
    return {
        "craftsman_id": craftsman_id,
        "craftsman_name": name,
        "load_dttm": EARLIER,
    } | overrides


def make_customer(customer_id, name="buyer", born=None, **overrides) -> dict:
    row = {
        "customer_id": customer_id,
        "customer_name": name,
        "customer_birthday": parse_date(born),
    }
    return row | {"load_dttm": EARLIER} | overrides


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Floats come last in the sort key, since they may be inexact."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def collect_tables(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> dict[str, list[tuple]]:
    snapshot = warehouse.snapshot()
    return {table.name: values(snapshot.read(table)) for table in tables}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(sql)


def write_csv_files(data_dir: str, output_dir: Path) -> str:
    """Reconstruct the original CSV files from the landing records archived in `data_dir`."""
    content_expr = "string_agg(record_text || chr(10), '' ORDER BY record_no)"
    for name, content in run_sql(
        f"SELECT file_name, {content_expr} FROM landing_records GROUP BY 1", data_dir
    ).fetchall():
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the SQL result in schema and rows, including duplicates. Floats use a tolerance."""
    expected = run_sql(sql, data_dir)
    dtypes = (str(dtype).lower() for dtype in expected.types)
    assert df.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    assert values(df) == [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sort_rows(expected.fetchall())
    ]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fail(*args, **kwargs):
    raise OSError("The disk is full.")
