"""Tests for warehouse commits, partitioning, branching and table maintenance."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from guildhall.plans import maintenance
from guildhall.plans.maintenance import compact, unused_folders
from guildhall.sources.literals import create_literal_df
from guildhall.sources.scratch import Scratch, get_checkpoint_dir
from guildhall.sources.warehouse import ConcurrentCommit, MissingTable, Warehouse
from guildhall.tables import ALL_TABLES, D_PRODUCTS, F_ORDERS
from tests.support import make_order, make_product, values


def create_orders_df(spark, *orders):
    return create_literal_df(
        spark,
        F_ORDERS.types,
        [[row[column] for column in F_ORDERS.columns] for row in orders],
    )


def ids(df):
    return [order_id for (order_id,) in values(df, "order_id")]


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@pytest.fixture
def warehouse(make_warehouse):
    orders = [
        make_order(1, "2023-01-31"),
        make_order(2, "2023-02-01"),
        make_order(3, "2023-12-31"),
        make_order(4, None),
    ]
    return make_warehouse(f_orders=orders, d_products=[make_product(1)])


def test_new_warehouse_has_empty_tables_with_declared_schemas(spark, tmp_path):
    snapshot = Warehouse.create(spark, tmp_path / "new").snapshot()
    for table in ALL_TABLES:
        assert snapshot.read(table).dtypes == [
            (name, dtype.replace(" ", "")) for name, dtype in table.types.items()
        ]
        assert snapshot.read(table).isEmpty()


def test_nonexistent_path_raises_table_not_found(spark, tmp_path):
    with pytest.raises(MissingTable):
        Warehouse(spark, tmp_path / "typo").read(F_ORDERS)


def test_uncommitted_writes_are_visible_only_within_transaction(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(F_ORDERS, create_orders_df(spark, make_order(5)))
        tx.clear(D_PRODUCTS)
        assert ids(tx.read(F_ORDERS)) == [1, 2, 3, 4, 5]
        assert (ids(warehouse.read(F_ORDERS)), warehouse.read(D_PRODUCTS).count()) == (
            [1, 2, 3, 4],
            1,
        )
    reader = Warehouse(spark, warehouse.root.path)
    assert (ids(reader.read(F_ORDERS)), reader.read(D_PRODUCTS).count()) == (
        [1, 2, 3, 4, 5],
        0,
    )
    assert ids(reader.snapshot(version=0).read(F_ORDERS)) == [1, 2, 3, 4]


def test_failed_write_rolls_back_transaction(warehouse):
    with pytest.raises(PySparkException), warehouse.transaction() as tx:
        tx.clear(D_PRODUCTS)
        failing_expr = F.when(F.col("order_id") == 3, F.raise_error("lost")).otherwise(
            "done"
        )
        tx.replace(F_ORDERS, tx.read(F_ORDERS).withColumn("order_status", failing_expr))
    assert values(warehouse.read(F_ORDERS), "order_status") == [("created",)] * 4
    assert warehouse.read(D_PRODUCTS).count() == 1


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentCommit), warehouse.transaction() as slow_tx:
        slow_tx.clear(F_ORDERS)
        with Warehouse(spark, warehouse.root.path).transaction() as fast_tx:
            fast_tx.clear(D_PRODUCTS)
    assert (warehouse.read(F_ORDERS).count(), warehouse.read(D_PRODUCTS).count()) == (
        4,
        0,
    )


@pytest.mark.parametrize("own_layout", [False, True])
def test_partitions_are_read_and_overwritten_individually(spark, warehouse, own_layout):
    if own_layout:
        compact(warehouse, F_ORDERS)
    assert ids(warehouse.read(F_ORDERS, ["2023-02", "2023-12", "none"])) == [2, 3, 4]
    assert ids(warehouse.read(F_ORDERS, [])) == []
    with warehouse.transaction() as tx:
        tx.replace(
            F_ORDERS,
            create_orders_df(
                spark, make_order(5, "2023-01-02"), make_order(6, "2023-02-02")
            ),
            ["2023-01", "2023-12"],
        )
    assert ids(warehouse.read(F_ORDERS)) == [2, 4, 5, 6]
    assert ids(warehouse.read(F_ORDERS, ["2023-01"])) == [5]
    assert tx.is_laid_out(F_ORDERS, ["2023-01"])
    assert (
        tx.is_laid_out(F_ORDERS, ["2023-01", "2023-02"])
        == tx.is_laid_out(F_ORDERS)
        == own_layout
    )
    with warehouse.transaction() as tx:
        tx.clear(F_ORDERS, ["none"])
    assert ids(warehouse.read(F_ORDERS)) == [2, 5, 6]


def test_partitioning_handles_min_and_max_dates(make_warehouse):
    warehouse = make_warehouse(
        f_orders=[
            make_order(1, "0001-01-01"),
            make_order(2, "1582-10-10"),
            make_order(3, "9999-12-31"),
        ]
    )
    months = ["0001-01", "1582-10", "9999-12"]
    before = values(warehouse.read(F_ORDERS))
    with warehouse.transaction() as tx:
        tx.replace(F_ORDERS, tx.read(F_ORDERS, months), months)
    assert [segment.partition for segment in tx.segments(F_ORDERS)] == [None, *months]
    assert values(warehouse.read(F_ORDERS)) == before


def test_rows_are_sorted_by_key_within_partition(make_warehouse):
    warehouse = make_warehouse(
        f_orders=[make_order(order_id) for order_id in (5, 1, 4, 2, 3)]
    )
    compact(warehouse, F_ORDERS)
    assert [row.order_id for row in warehouse.read(F_ORDERS).collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_branch_writes_do_not_modify_parent(spark, warehouse, tmp_path):
    files = sorted(to_local_path(warehouse.root.path).rglob("*"))
    branch = warehouse.branch(tmp_path / "branch with spaces")
    with branch.transaction() as tx:
        tx.replace(F_ORDERS, create_orders_df(spark, make_order(5)), ["2023-01"])
    assert (ids(branch.read(F_ORDERS)), ids(warehouse.read(F_ORDERS))) == (
        [2, 3, 4, 5],
        [1, 2, 3, 4],
    )
    assert sorted(to_local_path(warehouse.root.path).rglob("*")) == files


def test_copied_root_directory_is_self_contained(spark, warehouse, tmp_path):
    compact(warehouse, F_ORDERS)
    shutil.copytree(to_local_path(warehouse.root.path), tmp_path / "copy")
    copied_df = Warehouse(spark, tmp_path / "copy").read(F_ORDERS)
    assert ids(copied_df) == [1, 2, 3, 4]
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_compaction_rewrites_only_fragmented_partitions_and_leaves_old_folders_unused(
    spark, warehouse
):
    compact(warehouse, F_ORDERS)
    compacted_files = set(warehouse.read(F_ORDERS).inputFiles())
    for order_id in (5, 6, 7):
        with warehouse.transaction() as tx:
            tx.append(
                F_ORDERS, create_orders_df(spark, make_order(order_id, "2023-06-01"))
            )
    assert unused_folders(warehouse) == []

    compact(warehouse, F_ORDERS, most_segments=2)
    assert ids(warehouse.read(F_ORDERS)) == [1, 2, 3, 4, 5, 6, 7]
    assert len(set(warehouse.read(F_ORDERS).inputFiles()) ^ compacted_files) == 1
    assert len(unused_folders(warehouse)) == 3


def test_compaction_skips_large_segments(spark, make_warehouse, monkeypatch):
    monkeypatch.setattr(maintenance, "SMALL_SEGMENT", 10_000)
    warehouse = make_warehouse(
        f_orders=[make_order(order_id) for order_id in range(10_000)]
    )
    compact(warehouse, F_ORDERS)
    (large_segment,) = warehouse.snapshot().segments(F_ORDERS)
    with warehouse.transaction() as tx:
        for order_id in (-2, -1):
            tx.append(F_ORDERS, create_orders_df(spark, make_order(order_id)))

    compact(warehouse, F_ORDERS, most_segments=1)
    snapshot = warehouse.snapshot()
    retained_segment, compacted_segment = snapshot.segments(F_ORDERS)
    assert (
        retained_segment,
        ids(snapshot.read_segments(F_ORDERS, [compacted_segment])),
    ) == (large_segment, [-2, -1])


def test_scratch_writes_to_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, scratch
):
    other_df = scratch.keep(spark.range(3))
    with Scratch(spark) as scoped_scratch:
        files = scoped_scratch.keep(spark.range(3)).inputFiles()
        assert all(
            get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
        )
    assert not any(to_local_path(file).exists() for file in files)
    assert other_df.count() == 3
