"""Streaming job tests covering multiple micro-batches, out-of-order data and crash recovery."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from guildhall.plans.maintenance import truncate_warehouse
from guildhall.plans.quarantine import summarise_null_key_quarantine
from guildhall.plans.reporting import rebuild_report
from guildhall.queries import landing_sql, loads_sql, streams, streams_sql
from guildhall.queries.workspace import create_empty_warehouse, create_working_copy
from guildhall.sources.files import Folder
from guildhall.sources.warehouse import Warehouse
from guildhall.streaming import orders
from guildhall.streaming.batches import Pace
from guildhall.streaming.landing import land_arriving_files
from guildhall.tables import (
    CRAFTSMAN_REPORT,
    DAILY_STATUS_COUNTS,
    F_ORDERS,
    LAST_REFRESH,
    ORDER,
    ORDER_STATES,
    REJECTED_RECORDS,
    SITE2_ORDERS,
    SITE3_ORDER_LOG,
)
from tests.support import (
    NOW,
    TODAY,
    assert_matches_sql,
    make_craftsman,
    fail,
    make_log_entry,
    make_order,
    run_sql,
    values,
    write_csv_files,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(batch_files=1)


def split_into_files(data_dir: str, table, output_dir: Path) -> str:
    rows = pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
    random.Random(3).shuffle(rows)
    for i in range(3):
        write_table(output_dir / f"{i}.parquet", table, rows[i::3])
    return str(output_dir)


@pytest.fixture
def run_with_crashes(spark, monkeypatch):
    """Crash a stream just after its first commit and just before its second, then run it to completion."""
    original_publish = Folder.publish

    def publish_then_fail(*args):
        original_publish(*args)
        fail()

    def run(warehouse, start_query):
        for failing_publish in (publish_then_fail, fail):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="disk is full"
            ):
                patch.setattr(Folder, "publish", failing_publish)
                start_query(Warehouse(spark, warehouse.root.path)).awaitTermination()
        start_query(Warehouse(spark, warehouse.root.path)).awaitTermination()

    return run


def assert_null_keys_quarantined(warehouse, table, data_dir):
    expected_sql = (
        f"FROM ({loads_sql.ORDERS_WITHOUT_ID}) WHERE source_table = '{table.name}'"
    )
    assert_matches_sql(
        summarise_null_key_quarantine(warehouse.snapshot(), ORDER),
        expected_sql,
        data_dir,
    )


def assert_each_new_order_added_once(fact_df, data_dir):
    """Assert each new order is added once. Arrival order is undefined, so any intact source version is accepted."""
    rows = values(fact_df)
    allowed_rows_sql = f"""
        FROM f_orders UNION ALL
        SELECT {", ".join(ORDER.columns)}, {loads_sql.LOAD_TIME} FROM src2_orders ANTI JOIN f_orders USING (order_id)
    """
    assert set(rows) <= set(run_sql(allowed_rows_sql, data_dir).fetchall())
    assert [row[0] for row in rows] == sorted(
        row[0] for row in run_sql(loads_sql.LOADED_ORDERS, data_dir).fetchall()
    )


def test_new_orders_stream_into_fact_table(spark, sample_dir):
    assert_each_new_order_added_once(
        streams.stream_load_new_orders(spark, sample_dir), sample_dir
    )


def test_new_orders_are_appended_exactly_once_despite_crashes(
    spark, odd_dir, tmp_path, run_with_crashes
):
    warehouse = create_working_copy(spark, odd_dir)
    source_dir = split_into_files(odd_dir, SITE2_ORDERS, tmp_path)
    run_with_crashes(
        warehouse,
        lambda wh: orders.load_new_orders(wh, source_dir, NOW, ONE_FILE_PER_BATCH),
    )
    assert_each_new_order_added_once(warehouse.read(F_ORDERS), odd_dir)
    assert_null_keys_quarantined(warehouse, SITE2_ORDERS, odd_dir)


def test_order_states_converge_to_latest_despite_crashes(
    spark, odd_dir, tmp_path, run_with_crashes
):
    warehouse = create_empty_warehouse(spark)
    source_dir = split_into_files(odd_dir, SITE3_ORDER_LOG, tmp_path)
    run_with_crashes(
        warehouse,
        lambda wh: orders.track_order_states(wh, source_dir, ONE_FILE_PER_BATCH),
    )
    assert_matches_sql(
        warehouse.read(ORDER_STATES), streams_sql.LATEST_ORDER_STATES, odd_dir
    )
    assert_null_keys_quarantined(warehouse, SITE3_ORDER_LOG, odd_dir)


def test_report_stays_current_despite_crashes(
    copy_with_report, odd_dir, tmp_path, run_with_crashes
):
    warehouse = copy_with_report(odd_dir)
    source_dir = split_into_files(odd_dir, SITE3_ORDER_LOG, tmp_path)
    run_with_crashes(
        warehouse,
        lambda wh: orders.start_report_refresh(
            wh, source_dir, TODAY, NOW, ONE_FILE_PER_BATCH
        ),
    )
    assert_matches_sql(
        warehouse.read(CRAFTSMAN_REPORT), streams_sql.REPORT_AFTER_ORDER_LOG, odd_dir
    )


def test_status_changes_are_counted_exactly_once_despite_crashes(
    spark, odd_dir, tmp_path, run_with_crashes
):
    warehouse = create_empty_warehouse(spark)
    source_dir = split_into_files(odd_dir, SITE3_ORDER_LOG, tmp_path)
    run_with_crashes(
        warehouse,
        lambda wh: orders.count_status_changes(wh, source_dir, ONE_FILE_PER_BATCH),
    )
    assert_matches_sql(
        warehouse.read(DAILY_STATUS_COUNTS), streams_sql.DAILY_STATUS_COUNTS, odd_dir
    )


def test_csv_files_are_ingested_exactly_once_despite_crashes(
    spark, odd_dir, tmp_path, run_with_crashes
):
    warehouse = create_empty_warehouse(spark)
    table = SITE3_ORDER_LOG
    landing_dir = write_csv_files(odd_dir, tmp_path)
    run_with_crashes(
        warehouse,
        lambda wh: land_arriving_files(wh, landing_dir, table, ONE_FILE_PER_BATCH),
    )
    assert_matches_sql(
        warehouse.read(table.with_file_name()),
        f"FROM {landing_sql.landed_records_sql(table)}",
        odd_dir,
    )
    record_index_sql = "SELECT count(*) FROM landing_records WHERE file_name = r.file_name AND record_no < r.record_no"
    rejected_sql = f"""
        SELECT * REPLACE (({record_index_sql}) AS record_no) FROM ({landing_sql.REJECTED_RECORDS}) r
        WHERE table_name = '{table.name}'
    """
    assert_matches_sql(warehouse.read(REJECTED_RECORDS), rejected_sql, odd_dir)


def test_changing_order_month_moves_its_report_row(make_warehouse, tmp_path):
    warehouse = make_warehouse(
        d_craftsmen=[make_craftsman(1)],
        f_orders=[make_order(1, "2023-01-05"), make_order(2, "2023-09-05")],
    )
    with warehouse.transaction() as tx:
        rebuild_report(tx, TODAY)
    log_entries = [
        make_log_entry(1, "2023-12-02", created="2023-02-05"),
        make_log_entry(1, "2023-12-01", created="2023-01-05"),
    ]
    for i, entry in enumerate(log_entries):
        write_table(tmp_path / f"{i}.parquet", SITE3_ORDER_LOG, [entry])
        orders.start_report_refresh(warehouse, str(tmp_path), TODAY).awaitTermination()
        assert values(warehouse.read(CRAFTSMAN_REPORT), "report_period") == [
            ("2023-02",),
            ("2023-09",),
        ]
    assert values(warehouse.read(LAST_REFRESH), "report_period") == [
        ("2023-01",),
        ("2023-02",),
    ]


def test_concurrent_streams_share_warehouse_and_on_time_duplicate_clears_late_count(
    spark, tmp_path
):
    warehouse = create_empty_warehouse(spark)
    options = Pace(interval="100 milliseconds")
    queries = [
        job(warehouse, str(tmp_path), options)
        for job in (orders.count_status_changes, orders.track_order_states)
    ]
    try:
        for i, (received_at, late_count) in enumerate(
            [("2023-05-02 00:00:00.000001", 1), ("2023-05-02", 0)]
        ):
            write_table(
                tmp_path / "_draft",
                SITE3_ORDER_LOG,
                [make_log_entry(1, "2023-05-01", received=received_at)],
            )
            (tmp_path / "_draft").rename(tmp_path / f"{i}.parquet")
            for query in queries:
                query.processAllAvailable()
            assert values(
                warehouse.read(DAILY_STATUS_COUNTS), "change_count", "late_count"
            ) == [(1, late_count)]
            assert warehouse.read(ORDER_STATES).count() == 1
    finally:
        for query in queries:
            query.stop()


def test_stream_compacts_small_files_and_preserves_lineage(spark, tmp_path):
    file_names = [f"complete_src3_orders_2024_{i}.csv" for i in range(3)]
    for order_id, file_name in enumerate(file_names):
        (tmp_path / file_name).write_text(f"order_id\n{order_id}\n")
    warehouse = create_empty_warehouse(spark)
    options = Pace(batch_files=1, merge_every=3)
    land_arriving_files(
        warehouse, str(tmp_path), SITE3_ORDER_LOG, options
    ).awaitTermination()
    assert len(warehouse.snapshot().segments(SITE3_ORDER_LOG)) == 1
    assert values(
        warehouse.read(SITE3_ORDER_LOG.with_file_name()), "order_id", "file_name"
    ) == list(enumerate(file_names))


def test_branch_tracks_committed_batches_independently_of_parent(
    spark, tmp_path_factory
):
    parent = create_empty_warehouse(spark)
    source_dir = tmp_path_factory.mktemp("feed")
    write_table(
        source_dir / "1.parquet", SITE3_ORDER_LOG, [make_log_entry(1, "2023-05-01")]
    )
    orders.track_order_states(parent, str(source_dir)).awaitTermination()
    write_table(
        source_dir / "2.parquet", SITE3_ORDER_LOG, [make_log_entry(2, "2023-05-01")]
    )

    branch = parent.branch(tmp_path_factory.mktemp("branch"))
    orders.track_order_states(branch, str(source_dir)).awaitTermination()
    assert values(branch.read(ORDER_STATES), "order_id") == [(1,), (2,)]


def test_report_stream_applies_already_tracked_events_and_replays_after_truncate(
    make_warehouse, tmp_path
):
    warehouse = make_warehouse(d_craftsmen=[make_craftsman(1)])
    source_dir = str(tmp_path)
    write_table(
        tmp_path / "1.parquet",
        SITE3_ORDER_LOG,
        [make_log_entry(1, "2023-05-01"), make_log_entry(2, "2023-05-01")],
    )
    for _ in range(2):
        orders.track_order_states(warehouse, source_dir).awaitTermination()
        orders.start_report_refresh(warehouse, source_dir, TODAY).awaitTermination()
        for table in (ORDER_STATES, F_ORDERS):
            assert values(warehouse.read(table), "order_id") == [(1,), (2,)]
        truncate_warehouse(warehouse)
        assert warehouse.read(ORDER_STATES).isEmpty()


def test_small_batch_does_not_rewrite_state_segments(spark, tmp_path):
    warehouse = create_empty_warehouse(spark)
    write_table(
        tmp_path / "1.parquet",
        SITE3_ORDER_LOG,
        [make_log_entry(order_id, "2023-05-01") for order_id in range(2_000)],
    )
    orders.track_order_states(warehouse, str(tmp_path)).awaitTermination()
    before = warehouse.snapshot()
    write_table(
        tmp_path / "2.parquet",
        SITE3_ORDER_LOG,
        [make_log_entry(7, "2023-05-02", "done")],
    )
    orders.track_order_states(warehouse, str(tmp_path)).awaitTermination()
    assert warehouse.snapshot().segments(ORDER_STATES) == before.segments(ORDER_STATES)
    assert values(warehouse.read(ORDER_STATES.corrections), "order_id", "removed") == [
        (7, False),
        (7, True),
    ]
    assert values(warehouse.read(ORDER_STATES).groupBy("order_status").count()) == [
        ("created", 1_999),
        ("done", 1),
    ]
