"""Tests for reports, using a set of orders small enough to verify by hand."""

from datetime import date

import pytest

from guildhall.operators.frames import repeat_rows
from guildhall.operators.reports import craftsman_report
from guildhall.plans.reporting import rebuild_report
from guildhall.queries import measures
from guildhall.sources.warehouse import Warehouse
from guildhall.tables import UNDATED_ORDERS
from tests.support import (
    TODAY,
    make_craftsman,
    make_customer,
    make_order,
    make_product,
    values,
    write_tables,
)

STATUS_COUNTS = [
    f"count_order_{status}"
    for status in ("created", "in_progress", "delivery", "done", "not_done")
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path,
        d_craftsmen=[make_craftsman(1), make_craftsman(2, "without orders")],
        d_customers=[
            make_customer(1, born="2020-01-01"),
            make_customer(2, born="2012-01-01"),
        ],
        d_products=[
            make_product(1, "10.00", "toys"),
            make_product(2, "30.00", "ceramics"),
            make_product(3, None, None),
        ],
        f_orders=[
            make_order(1, "2023-03-01", "done", "2023-03-02"),
            make_order(2, "2023-03-01", "done", "2023-03-03"),
            make_order(3, "2023-03-01", "done", "2023-03-06", product_id=2),
            make_order(
                4, "2023-03-01", "done", "2023-05-20", product_id=2, customer_id=2
            ),
            make_order(5, "2023-03-31", None, product_id=3, customer_id=77),
            make_order(
                6, "2023-03-31", "Done", "2023-04-01", product_id=3, customer_id=None
            ),
            make_order(7, "2023-06-01", "not_done", product_id=77, customer_id=77),
            make_order(8, None),
            make_order(9, "2023-06-30", craftsman_id=77, customer_id=77),
        ],
    )


def test_undated_orders_are_quarantined(spark, data_dir):
    with Warehouse(spark, data_dir).transaction() as tx:
        rebuild_report(tx, TODAY)
    assert values(tx.read(UNDATED_ORDERS), "order_id") == [(8,)]


def test_backlog_includes_months_with_no_activity(spark, data_dir):
    assert values(measures.open_order_backlog(spark, data_dir)) == [
        ("2023-03", 3, 30, 10),
        ("2023-04", 3, 30, 40),
        ("2023-05", 2, 0, 61),
        ("2023-06", 4, 10, (91 + 91 + 29 + 0) / 4),
    ]


def test_repeat_rows_is_exact_across_chunk_boundaries(spark):
    counts_df = spark.range(1, 12).selectExpr("id", "id AS times")
    assert values(repeat_rows(counts_df, "times", piece=5).groupBy("id").count()) == [
        (n, n) for n in range(1, 12)
    ]
