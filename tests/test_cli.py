"""End-to-end tests of the daily CLI workflow. All personal data in the input files is synthetic."""

import json
import logging

import pytest

from guildhall.cli import main
from guildhall.sources.warehouse import Warehouse
from guildhall.tables import CRAFTSMAN_REPORT, CUSTOMER_REPORT, LOAD_REGISTER
from tests.support import make_order, values

FILES = {
    "complete_src3_craftsmen_2024.csv": "craftsman_id,craftsman_name\n1,\n",
    "complete_src3_customers_2024.csv": "customer_id,customer_birthday\n1,2020-01-01\n",
    "complete_src2_products_2024.csv": "product_id,product_price\n1,100\n",
    "complete_src2_orders_2024.csv": (
        "order_id,product_id,craftsman_id,customer_id,order_created_date\n1,1,1,1,2023-03-01\n"
    ),
}
CORRECTION = "order_id,craftsman_id,order_created_date,changed_at,received_at\n1,1,2023-04-01,{0},{0}\n"


def run(*words):
    main([str(arg) for arg in words])


@pytest.fixture(autouse=True)
def restored_log_level(caplog):
    """Restore the library's log level so the verbosity set by the CLI does not leak into other tests."""
    with caplog.at_level(logging.INFO, "guildhall"):
        yield


@pytest.fixture
def root(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, content in FILES.items():
        (tmp_path / "inbox" / name).write_text(content)
    run("create", tmp_path / "warehouse")
    run(
        "land",
        tmp_path / "warehouse",
        tmp_path / "inbox",
        "--default",
        "craftsman_name=unknown",
    )
    return tmp_path / "warehouse"


def test_land_load_correct_and_erase_end_to_end(spark, root, tmp_path, capsys, caplog):
    warehouse = Warehouse(spark, root)
    run("load", root, "--load-time", "2024-01-01", "--as-of", "2024-01-01")
    run("read-report", root, "--month", "2023-03", "--output", tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert values(
        report_df, "craftsman_name", "craftsman_money", "avg_age_customer"
    ) == [("unknown", 90, 4)]
    run("rebuild-reports", root)
    assert values(warehouse.read(CUSTOMER_REPORT), "customer_money") == [(100,)]

    (tmp_path / "inbox" / "complete_src3_orders_2024.csv").write_text(
        CORRECTION.format("2024-01-05 10:00:00")
    )
    run("stream", root, "land", tmp_path / "inbox")
    version = warehouse.snapshot().version
    run("query", root, "report_restatement")
    assert "removed" in capsys.readouterr().out
    assert warehouse.snapshot().version == version

    run("apply-order-log", root)
    assert {
        "Added 1 rows to f_orders",
        "Added 0 rows to f_orders and replaced 1",
    } <= set(caplog.messages)
    run("refresh-report", root)
    assert values(warehouse.read(CRAFTSMAN_REPORT), "report_period") == [("2023-04",)]
    run("sync", root)
    assert values(warehouse.read(LOAD_REGISTER), "id") == [(1,), (2,), (3,)]

    run("erase", root)
    assert warehouse.read(CRAFTSMAN_REPORT).isEmpty()
    run("unused-folders", root)
    assert f"{root}/data/" in capsys.readouterr().out


def test_invalid_path_exits_nonzero_with_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("read-report", tmp_path / "typo")
    assert (
        capsys.readouterr().err
        == "guildhall: The warehouse has no table craftsman_report.\n"
    )
