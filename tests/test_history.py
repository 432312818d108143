"""Tests for history queries, using datasets small enough to verify by hand."""

from datetime import datetime, timedelta
from decimal import Decimal

from guildhall.queries import measures, sites, upserts
from tests.support import (
    EARLIER,
    NOW,
    make_log_entry,
    make_order,
    make_product,
    values,
    write_tables,
)

ORDER_LOG = [
    make_log_entry(1, "2023-03-01 00:00", "Created"),
    make_log_entry(1, "2023-03-01 02:00", "In Progress"),
    make_log_entry(1, "2023-03-01 03:00", "in_progress"),
    make_log_entry(1, "2023-03-01 04:00", None),
    make_log_entry(1, "2023-03-01 07:00", "delivery"),
    make_log_entry(1, "2023-03-01 17:30", "Done"),
    make_log_entry(2, "2023-03-31 23:00", "created"),
    make_log_entry(2, "2023-04-01 00:00", "on_hold"),
    make_log_entry(2, "2023-04-02 00:00", "done"),
]


def test_transitions_are_classified_by_normalised_status(spark, tmp_path):
    assert values(
        sites.order_status_moves(spark, write_tables(tmp_path, src3_orders=ORDER_LOG))
    ) == [
        ("2023-03", "created", "in_progress", True, 1, 2),
        ("2023-03", "delivery", "done", True, 1, 10),
        ("2023-03", "in_progress", "delivery", True, 1, 5),
        ("2023-04", "created", "on_hold", False, 1, 1),
        ("2023-04", "on_hold", "done", False, 1, 24),
    ]


def test_status_history_preserves_raw_status_values(spark, tmp_path):
    periods_df = sites.order_status_history(
        spark, write_tables(tmp_path, src3_orders=ORDER_LOG)
    ).filter("order_id = 1")
    statuses = ["Created", "In Progress", "in_progress", "delivery", "Done"]
    assert values(periods_df, "period_no", "order_status") == list(
        enumerate(statuses, 1)
    )


def test_status_history_handles_thousands_of_entries_per_order(spark, tmp_path):
    event_time = datetime(2023, 3, 1)
    log = []
    expected = []
    for period_no, run_length in enumerate([1, 2, 1, 40, 3, 9] * 80, 1):
        status = ("created", "delivery", "done")[period_no % 3]
        start_time = event_time
        for _ in range(run_length):
            log += [
                make_log_entry(1, event_time.isoformat(), status),
                make_log_entry(1, event_time.isoformat(), "a lesser status"),
            ]
            event_time += timedelta(minutes=7)
        expected.append((1, period_no, status, start_time, event_time))
    expected[-1] = (*expected[-1][:-1], None)
    assert (
        values(
            sites.order_status_history(spark, write_tables(tmp_path, src3_orders=log))
        )
        == expected
    )


def test_stage_durations_use_first_occurrence_of_each_status(spark, tmp_path):
    milestones_df = sites.order_milestones(
        spark, write_tables(tmp_path, src3_orders=ORDER_LOG)
    )
    durations = values(
        milestones_df,
        "order_id",
        "waiting_hours",
        "making_hours",
        "shipping_hours",
        "done_at",
    )
    assert durations == [
        (1, 2, 5, 10.5, datetime(2023, 3, 1, 17, 30)),
        (2, None, None, None, datetime(2023, 4, 2)),
    ]


def test_cohorts_are_tracked_from_first_order_month(spark, tmp_path):
    purchases = [
        (1, "2023-01-05"),
        (2, "2023-01-31"),
        (1, "2023-03-01"),
        (1, "2023-03-02"),
        (3, "2023-03-09"),
        (4, None),
    ]
    orders = [
        make_order(order_id, day, customer_id=customer_id)
        for order_id, (customer_id, day) in enumerate(purchases)
    ]
    data_dir = write_tables(tmp_path, f_orders=orders, d_products=[make_product(1)])
    assert values(measures.customer_cohorts(spark, data_dir)) == [
        ("2023-01", "2023-01", 0, 2, 1.0, 2, 20),
        ("2023-01", "2023-03", 2, 1, 0.5, 2, 20),
        ("2023-03", "2023-03", 0, 1, 1.0, 1, 10),
    ]


def test_product_version_is_valid_until_superseded(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        d_products=[make_product(1), make_product(2)],
        src2_products=[make_product(1, "12.00"), make_product(2), make_product(3)],
    )
    versions_df = upserts.product_versions(spark, data_dir)
    assert values(
        versions_df, "product_id", "product_price", "valid_from", "valid_to"
    ) == [
        (1, 10, EARLIER, NOW),
        (1, 12, NOW, None),
        (2, 10, EARLIER, None),
        (3, 10, NOW, None),
    ]


def test_sales_use_price_as_of_start_of_order_date(spark, tmp_path):
    price_history = [
        ("4.00", datetime(2023, 2, 1)),
        ("5.00", datetime(2023, 2, 1)),
        (None, datetime(2023, 3, 1, 0, 0, 1)),
    ]
    data_dir = write_tables(
        tmp_path,
        d_products=[make_product(1, "10.00")],
        product_extracts=[
            make_product(1, price, load_dttm=load_time)
            for price, load_time in [*price_history, ("99.00", EARLIER)]
        ],
        f_orders=[make_order(month, f"2023-{month:02}-01") for month in (1, 3, 4, 12)],
    )
    assert values(measures.sales_at_order_price(spark, data_dir)) == [
        (1, "2023-01", 1, 1, 5, 10, Decimal("-4.5")),
        (1, "2023-03", 1, 1, 5, 10, Decimal("-4.5")),
        (1, "2023-04", 1, 1, 0, 10, -9),
        (1, "2023-12", 1, 0, 10, 10, 0),
    ]
