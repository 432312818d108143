"""Tests for vacuuming stale rows from storage. Customer names are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from guildhall.plans import maintenance, syncing
from guildhall.sources.files import TemporaryFolder
from guildhall.sources.warehouse import Warehouse
from guildhall.tables import D_CUSTOMERS
from tests.support import NOW, TODAY, collect_tables, make_customer, fail


@pytest.fixture
def warehouse(make_warehouse):
    """Return a warehouse with one renamed customer whose old row is still in the table's data files."""
    customers = [
        make_customer(customer_id, "former name" if customer_id == 7 else "other")
        for customer_id in range(500)
    ]
    warehouse = make_warehouse(
        d_customers=customers, src3_customers=[make_customer(7, "present name")]
    )
    maintenance.compact(warehouse, D_CUSTOMERS)
    syncing.sync_warehouse(warehouse, NOW, TODAY)
    return warehouse


def find_files_with_former_name(warehouse):
    files = Path(warehouse.root.path.removeprefix("file:")).rglob("*.parquet")
    return {
        f"file:{file}"
        for file in files
        if "former name" in str(pq.ParquetFile(file).read().to_pylist())
    }


def test_vacuum_deletes_stale_files_from_current_run_and_is_safe_to_retry(
    warehouse, monkeypatch
):
    before = collect_tables(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TemporaryFolder, "holds", fail)
        maintenance.vacuum(warehouse)
    assert collect_tables(warehouse) == before

    version = warehouse.snapshot().version
    preexisting_tables = [
        "f_orders",
        "d_craftsmen",
        "d_customers",
        "d_products",
        "load_register",
    ]
    assert maintenance.vacuum(warehouse) == [
        warehouse.root.resolve(f"{name}.parquet") for name in preexisting_tables
    ]
    assert find_files_with_former_name(warehouse) == {
        warehouse.root.resolve("d_customers.parquet")
    }
    assert (
        collect_tables(warehouse) == before and warehouse.snapshot().version == version
    )


def test_vacuum_lists_files_from_earlier_runs_without_deleting_them(spark, warehouse):
    stale_files = find_files_with_former_name(warehouse)
    retained_paths = tuple(maintenance.vacuum(Warehouse(spark, warehouse.root.path)))
    assert find_files_with_former_name(warehouse) == stale_files
    assert len(stale_files) == 3 and all(
        file.startswith(retained_paths) for file in stale_files
    )
