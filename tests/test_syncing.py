"""Tests for upserts and incremental report refreshes."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from guildhall.plans import loading, merging, register, reporting, syncing
from guildhall.plans.maintenance import compact, roll_back_loads
from guildhall.tables import (
    CRAFTSMAN_REPORT,
    F_ORDERS,
    LAST_REFRESH,
    ORDER,
    PRODUCT,
    UNDATED_ORDERS,
)
from tests.support import (
    EARLIER,
    LATER,
    NOW,
    TODAY,
    collect_tables,
    make_craftsman,
    make_customer,
    fail,
    make_log_entry,
    make_order,
    make_product,
    values,
)

TABLES = {
    "load_register": [{"id": 1, "load_dttm": EARLIER}],
    "d_craftsmen": [make_craftsman(1), make_craftsman(2)],
    "d_customers": [make_customer(1, name=None)],
    "d_products": [make_product(1), make_product(2)],
    "f_orders": [
        make_order(1, "2023-01-10"),
        make_order(2, "2023-02-10"),
        make_order(3, "2023-02-10", craftsman_id=2),
        make_order(4, "2023-04-10", product_id=2),
        make_order(5, "2023-05-10"),
    ],
    "src1_wide": [
        make_order(5, "2023-05-10", " Created ")
        | make_product(1)
        | make_craftsman(1)
        | {"customer_id": None}
    ],
    "src2_orders": [make_order(5, "2023-05-10"), make_order(6, None), make_order(None)],
    "src2_products": [make_product(2, "99.00")],
    "src3_orders": [make_log_entry(1, "2023-12-01", created="2023-02-20")],
}


@pytest.fixture
def warehouse(make_warehouse):
    """Return a warehouse whose next sync moves order 1 out of January, leaving it empty, and reprices product 2."""
    warehouse = make_warehouse(**TABLES)
    compact(warehouse, F_ORDERS)
    with warehouse.transaction() as tx:
        reporting.rebuild_report(tx, TODAY)
    return warehouse


def assert_report_is_current(warehouse, as_of=TODAY):
    snapshot = warehouse.snapshot()
    assert values(snapshot.read(CRAFTSMAN_REPORT)) == values(
        reporting.build_report_for_orders(snapshot, snapshot.read(F_ORDERS), as_of)
    )


def get_unchanged_partitions(before, after, table):
    return [
        segment.partition
        for segment in before.segments(table)
        if segment in after.segments(table)
    ]


def test_sync_rewrites_only_changed_partitions_and_rerun_only_updates_load_register(
    warehouse, monkeypatch
):
    monkeypatch.setattr(merging, "TABLE_BYTES_PER_CORRECTION", float("inf"))
    before = warehouse.snapshot()
    syncing.sync_warehouse(warehouse, NOW, TODAY)
    after = warehouse.snapshot()

    assert values(
        after.read(F_ORDERS).filter(F.col("load_dttm") > "2023-12-01"), "order_id"
    ) == [(1,), (6,)]
    assert after.read(F_ORDERS).count() == 6
    assert get_unchanged_partitions(before, after, F_ORDERS) == [
        "2023-02",
        "2023-04",
        "2023-05",
    ]
    assert get_unchanged_partitions(before, after, CRAFTSMAN_REPORT) == ["2023-05"]
    assert values(after.read(LAST_REFRESH), *CRAFTSMAN_REPORT.key) == [
        (1, "2023-01"),
        (1, "2023-02"),
        (1, "2023-04"),
    ]
    assert values(reporting.read_refreshed_rows(warehouse), "report_period") == [
        ("2023-02",),
        ("2023-04",),
    ]
    assert after.read(CRAFTSMAN_REPORT, ["2023-01"]).isEmpty()
    assert values(after.read(UNDATED_ORDERS), "order_id") == [(6,)]
    assert values(after.read(ORDER.null_keys), "source_table", "row_count") == [
        ("src2_orders", 1)
    ]
    assert_report_is_current(warehouse)

    syncing.sync_warehouse(warehouse, LATER, TODAY)
    after_rerun = warehouse.snapshot()
    assert [
        name
        for name in after_rerun.tables
        if after_rerun.tables[name] != after.tables[name]
    ] == ["load_register"]


def test_failed_sync_leaves_all_tables_unchanged(warehouse, monkeypatch):
    before = collect_tables(warehouse)
    monkeypatch.setattr(syncing, "refresh_report", fail)
    with pytest.raises(OSError):
        syncing.sync_warehouse(warehouse, NOW, TODAY)
    assert collect_tables(warehouse) == before


def test_single_refresh_covers_multiple_loads(warehouse):
    syncing.apply_order_log(warehouse, NOW)
    loading.load_warehouse(warehouse, NOW, as_of=None)
    with warehouse.transaction() as tx, register.one_load(tx, LATER):
        syncing.upsert_from_sites(tx, PRODUCT)
    with warehouse.transaction() as tx:
        reporting.refresh_report(tx, TODAY)
    assert tx.read(LAST_REFRESH).count() == 3
    assert_report_is_current(warehouse)


def test_new_as_of_date_triggers_full_report_rebuild(warehouse):
    before = warehouse.snapshot()
    syncing.sync_warehouse(warehouse, NOW, date(2030, 1, 1))
    assert (
        get_unchanged_partitions(before, warehouse.snapshot(), CRAFTSMAN_REPORT) == []
    )
    assert reporting.get_report_as_of(warehouse.snapshot()) == date(2030, 1, 1)


@pytest.mark.parametrize(
    ("since_last_read", "applied_again"), [(False, []), (True, [(1,)])]
)
def test_order_log_is_applied_incrementally_since_last_load(
    make_warehouse, monkeypatch, since_last_read, applied_again
):
    warehouse = make_warehouse(
        load_register=[{"id": 1, "load_dttm": datetime(2023, 6, 1)}],
        f_orders=[make_order(1), make_order(2)],
        src3_orders=[
            make_log_entry(1, "2023-05-20", "done"),
            make_log_entry(1, "2023-05-10", "delivery", received="2023-06-10"),
            make_log_entry(2, "2023-06-01", "done"),
            make_log_entry(3, "2023-06-02"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(syncing, "merge_changes", fail)
        syncing.apply_order_log(warehouse, NOW)
    assert register.load_time(warehouse.snapshot()) == datetime(2023, 6, 1)

    syncing.apply_order_log(warehouse, datetime(2023, 6, 5))
    assert values(warehouse.read(F_ORDERS), "order_id", "order_status") == [
        (1, "done"),
        (2, "created"),
        (3, "created"),
    ]

    with warehouse.transaction() as tx, register.one_load(tx, NOW):
        tx.clear(F_ORDERS)
    syncing.apply_order_log(warehouse, LATER, since_last_read)
    assert values(warehouse.read(F_ORDERS), "order_id") == applied_again


def test_refresh_since_previous_load_preserves_unaffected_rows(make_warehouse):
    warehouse = make_warehouse(
        load_register=[
            {"id": load_id, "load_dttm": load_time}
            for load_id, load_time in enumerate((EARLIER, NOW, NOW))
        ],
        d_craftsmen=[make_craftsman(1), make_craftsman(2)],
        f_orders=[
            make_order(1),
            make_order(2, load_dttm=NOW),
            make_order(3, craftsman_id=2),
        ],
    )
    with warehouse.transaction() as tx:
        reporting.rebuild_report(tx, TODAY)
        tx.replace(
            CRAFTSMAN_REPORT,
            tx.read(CRAFTSMAN_REPORT).withColumn("count_order", F.lit(-1)),
        )
    for _ in range(2):
        with warehouse.transaction() as tx:
            reporting.refresh_report_since_load(tx, TODAY)
        assert values(
            reporting.read_report(warehouse), "craftsman_id", "count_order"
        ) == [(1, 2), (2, -1)]


def test_backfill_rewrites_only_requested_months_and_clears_those_without_orders(
    warehouse,
):
    syncing.apply_order_log(warehouse, NOW)
    before = warehouse.snapshot()
    with warehouse.transaction() as tx:
        reporting.backfill_report(tx, "2022-12", "2023-01", TODAY)
    assert [segment.partition for segment in tx.segments(CRAFTSMAN_REPORT)] == [
        "2023-02",
        "2023-04",
        "2023-05",
    ]
    assert get_unchanged_partitions(before, tx, CRAFTSMAN_REPORT) == [
        "2023-02",
        "2023-04",
        "2023-05",
    ]
    for invalid_range in (
        ("2023-02", "2023-01"),
        ("2023-13", "2024-01"),
        ("2023-1", "2023-02"),
    ):
        with pytest.raises(ValueError), warehouse.transaction() as tx:
            reporting.backfill_report(tx, *invalid_range, TODAY)


def test_backfill_rejects_mismatched_as_of_date(warehouse):
    version = warehouse.snapshot().version
    with pytest.raises(reporting.MixedAges), warehouse.transaction() as tx:
        reporting.backfill_report(tx, "2023-01", "2023-01", date(2030, 1, 1))
    assert warehouse.snapshot().version == version


@pytest.mark.parametrize(
    "changed",
    [make_craftsman(1, "renamed"), make_craftsman(2, "new")],
    ids=["known", "new"],
)
def test_craftsman_upsert_refreshes_all_their_months(make_warehouse, changed):
    orders = [
        make_order(i, f"2023-0{i}-05", craftsman_id=1 + i % 2) for i in range(1, 5)
    ]
    warehouse = make_warehouse(
        d_craftsmen=[make_craftsman(1)], f_orders=orders, src3_craftsmen=[changed]
    )
    with warehouse.transaction() as tx:
        reporting.rebuild_report(tx, TODAY)
    syncing.sync_warehouse(warehouse, NOW, TODAY)
    assert warehouse.read(LAST_REFRESH).count() == 2
    assert_report_is_current(warehouse)


def test_rollback_removes_rows_from_report_and_next_load_restores_them(
    warehouse, monkeypatch
):
    syncing.sync_warehouse(warehouse, NOW, TODAY)
    synced_tables = collect_tables(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(reporting, "replace_rows", fail)
        roll_back_loads(warehouse, NOW, TODAY)
    assert collect_tables(warehouse) == synced_tables

    roll_back_loads(warehouse, NOW, TODAY)
    after_rollback = warehouse.snapshot()
    assert values(after_rollback.read(F_ORDERS), "order_id") == [(2,), (3,), (4,), (5,)]
    assert register.load_time(after_rollback) == EARLIER
    assert_report_is_current(warehouse)
    roll_back_loads(warehouse, NOW, TODAY)
    assert warehouse.snapshot().version == after_rollback.version

    syncing.sync_warehouse(warehouse, NOW, TODAY)
    assert collect_tables(warehouse) == synced_tables
