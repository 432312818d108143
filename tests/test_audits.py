"""Test the audit queries on small datasets with hand-computed expected results."""

from datetime import date

from guildhall.plans.reporting import rebuild_report
from guildhall.queries import audits
from guildhall.tables import F_ORDERS
from tests.support import (
    TODAY,
    make_craftsman,
    make_log_entry,
    make_order,
    make_product,
    values,
    write_tables,
)


def test_site_mismatches_compare_only_current_version_per_site(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        src2_orders=[
            make_order(1, status="In Progress"),
            make_order(2, status="done"),
            make_order(3, status="done"),
            make_order(4),
        ],
        src3_orders=[
            make_log_entry(1, "2023-03-01", "not_done"),
            make_log_entry(1, "2023-03-02", "in_progress"),
            make_log_entry(2, "2023-03-02", None),
            make_log_entry(3, "2023-03-02", "delivery"),
        ],
    )
    mismatches_df = audits.site_disagreements(spark, data_dir).filter(
        "differing_ids > 0"
    )
    assert values(mismatches_df) == [("order", 2, 3, "order_status", 3, 2, 1)]


def test_sale_is_misattributed_when_no_listed_craftsman_is_credited(spark, tmp_path):
    sales = [(1, 5), (1, 6), (1, 7), (1, 7), (1, None), (2, 7), (3, 7)]
    data_dir = write_tables(
        tmp_path,
        d_products=[make_product(1, "10.00")],
        src2_products=[
            make_product(1, craftsman_id=6),
            make_product(1, craftsman_id=5),
            make_product(2, craftsman_id=None),
        ],
        f_orders=[
            make_order(n, product_id=product_id, craftsman_id=craftsman_id)
            for n, (product_id, craftsman_id) in enumerate(sales)
        ],
    )
    assert values(audits.misattributed_sales(spark, data_dir)) == [
        (1, None, 5, 1, 10, date(2023, 3, 1)),
        (1, 7, 5, 2, 20, date(2023, 3, 1)),
    ]


def test_order_is_stalled_when_age_exceeds_product_type_percentile(spark, tmp_path):
    completed = [
        make_order(days, "2023-03-10", "done", f"2023-03-{10 + days:02}")
        for days in (-5, 1, 2, 3, 20)
    ]
    incomplete = [
        make_order(101, "2023-12-29"),
        make_order(102, "2023-12-28", "delivery"),
        make_order(103, "2023-01-01", "not_done"),
        make_order(104, "2023-01-01", product_id=2),
        make_order(105, None),
    ]
    data_dir = write_tables(
        tmp_path,
        d_products=[make_product(1), make_product(2, kind="new")],
        f_orders=completed + incomplete,
    )
    assert values(audits.stalled_orders(spark, data_dir, percent=75)) == [
        (102, 1, "delivery", "toys", 4, 3)
    ]


def test_order_is_open_unless_normalized_status_is_terminal(spark, tmp_path):
    statuses = ["In Progress", "on_hold", None, "Done", " not-done"]
    orders = [
        make_order(0, "2023-03-01", "done", "2023-03-02"),
        *(make_order(n, status=s) for n, s in enumerate(statuses, 1)),
    ]
    stalled_df = audits.stalled_orders(spark, write_tables(tmp_path, f_orders=orders))
    assert values(stalled_df, "order_id", "order_status") == [
        (1, "In Progress"),
        (2, "on_hold"),
        (3, None),
    ]


def test_report_drift_detects_missing_surplus_and_outdated_rows(spark, make_warehouse):
    warehouse = make_warehouse(
        d_craftsmen=[make_craftsman(1)],
        f_orders=[make_order(n, f"2023-0{n}-01") for n in (1, 2, 3)],
    )
    updated_orders = [
        make_order(1, "2023-01-01"),
        make_order(2, "2023-02-01", "delivery"),
        make_order(3, "2023-04-01"),
    ]
    with warehouse.transaction() as tx:
        rebuild_report(tx, TODAY)
        tx.replace(F_ORDERS, make_warehouse(f_orders=updated_orders).read(F_ORDERS))
    assert values(audits.report_drift(spark, warehouse.root.path)) == [
        (1, "2023-02", "outdated", "count_order_created,count_order_delivery"),
        (1, "2023-03", "surplus", None),
        (1, "2023-04", "missing", None),
    ]


def test_legacy_report_differences_are_counted_per_month(spark, tmp_path):
    completion_dates = ["2023-03-02"] * 3 + ["2023-03-20"]
    completed = [
        make_order(n, "2023-03-01", "done", day, product_id=n % 2)
        for n, day in enumerate(completion_dates)
    ]
    data_dir = write_tables(
        tmp_path,
        d_craftsmen=[make_craftsman(1)],
        d_products=[make_product(0, kind="toys"), make_product(1, kind="lace")],
        f_orders=[*completed, make_order(9, "2023-04-01", "not_done")],
    )
    # In March, two tied categories fan the four orders out to eight rows.
    assert values(audits.legacy_report_differences(spark, data_dir)) == [
        ("2023-03", 1, 8, 1, 1, 1),
        ("2023-04", 1, 1, 0, 0, 0),
    ]
