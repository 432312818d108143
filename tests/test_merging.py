"""Tests that loads produce the same tables whether the key count is above or below the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from guildhall.operators import changes
from guildhall.plans import loading, merging, register, reporting, syncing
from guildhall.plans.maintenance import compact
from guildhall.queries import loads_sql, upserts_sql
from guildhall.queries.workspace import create_working_copy
from guildhall.tables import (
    CRAFTSMAN_REPORT,
    D_CUSTOMERS,
    F_ORDERS,
    ORDER,
    SITE2_ORDERS,
)
from tests.support import (
    NOW,
    TODAY,
    assert_matches_sql,
    make_craftsman,
    make_customer,
    make_log_entry,
    make_order,
    values,
)


def test_small_delivery_prunes_merge_candidates_by_key(make_warehouse, monkeypatch):
    existing_orders = [make_order(order_id) for order_id in range(20_000)]
    snapshot = make_warehouse(
        f_orders=existing_orders,
        src2_orders=[make_order(None), make_order(19_997), make_order(20_001)] * 2,
    ).snapshot()
    assert values(
        merging.read_merge_candidates(snapshot, ORDER, [SITE2_ORDERS]), "order_id"
    ) == [(19_997,)]

    monkeypatch.setattr(changes, "MOST_KEYS_TO_BROADCAST", 3)
    assert values(
        merging.read_merge_candidates(snapshot, ORDER, [SITE2_ORDERS]), "order_id"
    ) == [(19_997,), (19_998,), (19_999,)]


def test_outlier_key_does_not_widen_range_filter(spark, monkeypatch):
    monkeypatch.setattr(changes, "MOST_KEYS_TO_BROADCAST", 0)
    keys_df = spark.range(1).select(
        F.explode(F.lit([5, 2_000_001, 2_000_003])).alias("id")
    )
    pruned_df = changes.narrowed_to(spark.range(3_000_000), keys_df, "id")
    assert values(pruned_df) == [(5,), (2_000_001,), (2_000_002,), (2_000_003,)]


@pytest.mark.parametrize("most_keys", [0, 1_000_000])
@pytest.mark.parametrize(
    ("load_table", "expected"),
    [
        (loading.insert_new_rows, loads_sql.LOADED_ORDERS),
        (syncing.upsert_from_sites, upserts_sql.UPSERTED_ORDERS),
    ],
    ids=["insert", "upsert"],
)
def test_merge_strategies_produce_the_same_fact_table(
    spark, odd_dir, monkeypatch, load_table, expected, most_keys
):
    monkeypatch.setattr(merging, "SMALL_DELIVERY", float("inf"))
    for module in (changes, merging):
        monkeypatch.setattr(module, "MOST_KEYS_TO_BROADCAST", most_keys)
    warehouse = create_working_copy(spark, odd_dir)
    compact(warehouse, F_ORDERS)
    with warehouse.transaction() as tx, register.one_load(tx, NOW):
        load_table(tx, ORDER)
    assert_matches_sql(warehouse.read(F_ORDERS), expected, odd_dir)


def test_empty_delivery_leaves_orders_unchanged(make_warehouse):
    warehouse = make_warehouse(f_orders=[make_order(1)])
    with warehouse.transaction() as tx, register.one_load(tx, NOW):
        for source in ORDER.sources:
            tx.clear(source)
        loading.insert_new_rows(tx, ORDER)
        syncing.upsert_from_sites(tx, ORDER)
    assert tx.segments(F_ORDERS) == warehouse.snapshot(version=0).segments(F_ORDERS)


def count_rows_written(before, after, table):
    new_segments = [
        segment
        for name in (table.name, table.corrections.name)
        for segment in after.tables.get(name, [])
        if segment not in before.tables.get(name, [])
    ]
    return after.read_segments(table, new_segments).count()


def test_single_row_update_writes_only_new_version_and_tombstone(make_warehouse):
    warehouse = make_warehouse(
        d_craftsmen=[make_craftsman(craftsman_id) for craftsman_id in range(2_000)],
        d_customers=[make_customer(customer_id) for customer_id in range(2_000)],
        f_orders=[
            make_order(order_id, craftsman_id=order_id) for order_id in range(2_000)
        ],
        src3_customers=[make_customer(7, name="renamed")],
        src3_orders=[make_log_entry(9, "2023-12-01", "done", craftsman_id=9)],
    )
    with warehouse.transaction() as tx:
        reporting.rebuild_report(tx, TODAY)
    before = warehouse.snapshot()
    syncing.sync_warehouse(warehouse, NOW, TODAY)
    after = warehouse.snapshot()
    assert [
        count_rows_written(before, after, table)
        for table in (D_CUSTOMERS, F_ORDERS, CRAFTSMAN_REPORT)
    ] == [2, 2, 2]
    assert values(after.read(D_CUSTOMERS).groupBy("customer_name").count()) == [
        ("buyer", 1_999),
        ("renamed", 1),
    ]
    assert reporting.check_report(after).isEmpty()

    with warehouse.transaction() as tx:
        tx.clear(F_ORDERS)
        reporting.backfill_report(tx, "2023-03", "2023-03", TODAY)
    assert warehouse.read(CRAFTSMAN_REPORT).isEmpty()


def test_reads_stay_consistent_as_corrections_accumulate_and_are_compacted(
    make_warehouse, monkeypatch
):
    monkeypatch.setattr(merging, "MOST_KEYS_TO_BROADCAST", 6)
    month_by_order = dict.fromkeys(range(500), "2023-03")
    warehouse = make_warehouse(
        f_orders=[make_order(order_id) for order_id in month_by_order]
    )
    correction_flags = []

    def assert_orders_in_expected_partitions():
        for month in ("2023-03", "2023-04"):
            assert values(warehouse.read(F_ORDERS, [month]), "order_id") == [
                (key,) for key in month_by_order if month_by_order[key] == month
            ]
        correction_flags.append(warehouse.snapshot().has_corrections(F_ORDERS))

    for order_id, month in [
        (1, "2023-04"),
        (1, "2023-03"),
        (2, "2023-04"),
        (1, "2023-04"),
        (2, "2023-03"),
    ]:
        month_by_order[order_id] = month
        with warehouse.transaction() as tx:
            changes_df = (
                tx.read(F_ORDERS)
                .filter(f"order_id = {order_id}")
                .withColumn("previous", F.struct("*"))
            )
            merging.merge_changes(
                tx,
                F_ORDERS,
                changes_df.withColumn("order_created_date", F.to_date(F.lit(month))),
            )
        assert_orders_in_expected_partitions()
    compact(warehouse, F_ORDERS)
    assert_orders_in_expected_partitions()
    assert correction_flags == [True, True, True, False, True, False]
