"""Tests for the load register, insert-only loads, restarts and truncation."""

from datetime import date

import pytest

from guildhall.plans import loading, register, syncing
from guildhall.plans.maintenance import truncate_warehouse, unused_folders
from guildhall.plans.quarantine import (
    quarantine_null_keys,
    summarise_null_key_quarantine,
)
from guildhall.plans.reporting import read_report
from guildhall.sources.warehouse import Warehouse
from guildhall.tables import (
    CRAFTSMAN,
    CRAFTSMAN_REPORT,
    D_CRAFTSMEN,
    F_ORDERS,
    LOAD_REGISTER,
    ORDER,
    SITE2_ORDERS,
    WAREHOUSE_TABLES,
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
    make_order,
    make_product,
    values,
)

TABLES = {
    "load_register": [{"id": 2, "load_dttm": EARLIER}, {"id": 7, "load_dttm": EARLIER}],
    "d_craftsmen": [
        make_craftsman(1, "stored"),
        make_craftsman(9, "gone from the site"),
    ],
    "f_orders": [make_order(1)],
    "src3_craftsmen": [
        make_craftsman(1, "renamed"),
        *(make_craftsman(2, name) for name in ("a", None, "b", "b")),
        make_craftsman(None),
    ],
    "src3_customers": [make_customer(1)],
    "src2_products": [make_product(1)],
    "src2_orders": [
        make_order(1, status="done"),
        make_order(2, "2019-05-05", craftsman_id=2),
        make_order(None),
        make_order(None),
    ],
}


@pytest.fixture
def warehouse(make_warehouse):
    return make_warehouse(**TABLES)


def test_first_load_has_id_one(make_warehouse):
    with make_warehouse().transaction() as tx:
        assert register.open_load(tx, EARLIER) == register.Load(1, EARLIER)
    assert values(tx.read(LOAD_REGISTER)) == [(1, EARLIER)]


@pytest.mark.parametrize(
    "load_table", [loading.insert_new_rows, syncing.upsert_from_sites]
)
def test_loading_a_table_requires_an_open_load(warehouse, load_table):
    with pytest.raises(register.NoOpenLoadError), warehouse.transaction() as tx:
        load_table(tx, CRAFTSMAN)
    assert warehouse.snapshot().version == 0
    assert unused_folders(warehouse) == []


def test_load_inserts_new_keys_once_and_rerun_only_adds_register_row(warehouse):
    checked_tables = [*WAREHOUSE_TABLES, CRAFTSMAN.null_keys, ORDER.null_keys]
    assert loading.load_warehouse(warehouse, NOW, TODAY) == register.Load(8, NOW)
    assert values(
        warehouse.read(D_CRAFTSMEN), "craftsman_id", "craftsman_name", "load_dttm"
    ) == [
        (1, "stored", EARLIER),
        (2, "b", NOW),
        (9, "gone from the site", EARLIER),
    ]
    assert values(warehouse.read(F_ORDERS), "order_id", "order_status") == [
        (1, "created"),
        (2, "created"),
    ]
    assert values(read_report(warehouse), *CRAFTSMAN_REPORT.key) == [
        (1, "2023-03"),
        (2, "2019-05"),
    ]
    after_first_load = collect_tables(warehouse, checked_tables)
    assert after_first_load["order_null_keys"] == [
        ("src2_orders", 1, 1, 1, date(2023, 3, 1), None, "created", 2)
    ]
    assert after_first_load["craftsman_null_keys"] == [
        ("src3_craftsmen", "maker", None, None, None, 1)
    ]

    loading.load_warehouse(warehouse, LATER, TODAY)
    assert collect_tables(warehouse, checked_tables) == after_first_load | {
        "load_register": [*after_first_load["load_register"], (9, LATER)]
    }


def test_insert_writes_only_new_rows(warehouse):
    with warehouse.transaction() as tx, register.one_load(tx, NOW):
        loading.insert_new_rows(tx, ORDER)
    new_segments = [segment for segment in tx.segments(F_ORDERS) if segment.partition]
    assert values(tx.read_segments(F_ORDERS, new_segments), "order_id") == [(2,)]


def test_quarantine_retains_existing_rows_and_adds_only_new_ones(warehouse):
    with warehouse.transaction() as tx:
        source_df = tx.read(SITE2_ORDERS)
        for batch_df, expected_count in (
            (source_df, 2),
            (source_df.union(source_df), 4),
            (source_df.limit(0), 4),
        ):
            tx.replace(SITE2_ORDERS, batch_df)
            quarantine_null_keys(tx, ORDER, ORDER.sources)
            assert values(summarise_null_key_quarantine(tx, ORDER), "row_count") == [
                (expected_count,)
            ]


@pytest.mark.parametrize(
    "failing_step",
    ["load_dimensions", "quarantine_null_keys", "load_fact", "rebuild_report"],
)
def test_restarted_load_matches_uninterrupted_load(
    spark, make_warehouse, warehouse, monkeypatch, failing_step
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loading, failing_step, fail)
        loading.load_warehouse(warehouse, NOW, TODAY)
    assert read_report(warehouse).isEmpty()

    restarted = Warehouse(spark, warehouse.root.path)
    assert loading.load_warehouse(restarted, LATER, TODAY) == register.Load(8, NOW)
    assert register.current_load(restarted.snapshot()) is None
    uninterrupted = make_warehouse(**TABLES)
    loading.load_warehouse(uninterrupted, NOW, TODAY)
    assert collect_tables(restarted) == collect_tables(uninterrupted)


def test_interrupted_load_can_resume_after_another_job(warehouse):
    interrupted_load = loading.start_or_resume_load(warehouse, NOW)
    syncing.apply_order_log(warehouse, LATER)
    assert loading.load_warehouse(warehouse, LATER, as_of=None) == interrupted_load
    assert values(warehouse.read(LOAD_REGISTER))[2:] == [(8, NOW), (9, LATER)]


def test_truncate_preserves_schemas_and_sources_and_is_idempotent(warehouse):
    loading.load_warehouse(warehouse, NOW, TODAY)
    loading.start_or_resume_load(warehouse, LATER)
    before = warehouse.snapshot()
    truncate_warehouse(warehouse)
    after = warehouse.snapshot()
    for table in WAREHOUSE_TABLES:
        assert after.read(table).isEmpty()
        assert after.read(table).dtypes == before.read(table).dtypes
    assert len(read_report(warehouse).columns) == 18
    assert after.read(SITE2_ORDERS).count() == 4
    assert register.current_load(after) is None

    truncate_warehouse(warehouse)
    assert warehouse.snapshot().version == after.version
