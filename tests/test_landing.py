"""Tests for landing CSV files: type parsing, quarantine, defaults and full refresh. The files are synthetic."""

import logging
from datetime import date, datetime
from decimal import Decimal

import pytest

from guildhall.functions.csv import parse_field
from guildhall.operators.landing import (
    check_headers,
    extract_file_headers,
    resolve_files,
)
from guildhall.plans.landing import DeliveryRefused, land_delivery
from guildhall.sources.delivery import read_delivery
from guildhall.sources.literals import create_literal_df
from guildhall.tables import (
    F_ORDERS,
    LANDING_AUDIT,
    REJECTED_RECORDS,
    SITE3_CRAFTSMEN,
    SITE3_CUSTOMERS,
    SOURCES,
)
from tests.support import (
    collect_tables,
    make_craftsman,
    make_customer,
    make_order,
    values,
)

CUSTOMERS_FILE = "complete_src3_customers_2024.csv"
CRAFTSMEN_FILE = "complete_src3_craftsmen_2024.csv"
FILES = {
    CUSTOMERS_FILE: [
        "customer_birthday,customer_id,remark,customer_name",
        '1990-01-31,1,,"Doe, ""J."""',
        ",1",
        '"",,""," ",surplus',
        ",,,,surplus",
        "soon,x,call back",
        "soon,x",
        "customer_birthday,customer_id",
    ],
    CRAFTSMEN_FILE: ['"craftsman_id"', "7", "-7"],
    "complete_src3_customers_old.csv": ["customer_id", "99"],
}


@pytest.fixture
def delivery(tmp_path):
    for name, records in FILES.items():
        (tmp_path / name).write_text("\n".join(records))
    return str(tmp_path)


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            "bigint",
            {"0": 0, "0" * 30 + "7": 7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "-1", "+1", " 1", "1\n", "1.0"],
        ),
        (
            "decimal(12,2)",
            {"5": 5, "9999999999.99": Decimal("9999999999.99")},
            ["1.", ".5", "1.005", "1" * 11, "1e2"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-1-01", "2023", "0000-01-01", "2023-01-01 "],
        ),
        (
            "timestamp_ntz",
            {"2023-03-26 02:30:00": datetime(2023, 3, 26, 2, 30)},
            [
                "2023-01-01",
                "2023-01-01T00:00:00",
                "2023-01-01 24:00:00",
                "2023-01-01 23:59:60",
                "2023-01-01 00:00:00.5",
            ],
        ),
    ],
)
def test_parse_field_accepts_only_strict_formats(spark, kind, valid, invalid):
    input_df = create_literal_df(
        spark, {"text": "string"}, [(text,) for text in [*valid, *invalid]]
    )
    assert dict(
        input_df.select("text", parse_field("text", kind)).collect()
    ) == valid | dict.fromkeys(invalid)


def test_records_are_loaded_or_rejected_with_first_validation_error(
    make_warehouse, delivery, caplog
):
    warehouse = make_warehouse()
    with caplog.at_level(logging.INFO, "guildhall"):
        land_delivery(warehouse, delivery)

    assert values(warehouse.read(SITE3_CUSTOMERS.with_file_name())) == [
        (None, " ", None, None, None, CUSTOMERS_FILE),
        (1, None, None, None, None, CUSTOMERS_FILE),
        (1, 'Doe, "J."', None, date(1990, 1, 31), None, CUSTOMERS_FILE),
    ]
    assert values(warehouse.read(REJECTED_RECORDS)) == [
        (CRAFTSMEN_FILE, 2, "src3_craftsmen", "invalid_value", "craftsman_id", "-7"),
        (CUSTOMERS_FILE, 4, "src3_customers", "no_value", None, ",,,,surplus"),
        (
            CUSTOMERS_FILE,
            5,
            "src3_customers",
            "unknown_column",
            "remark",
            "soon,x,call back",
        ),
        (
            CUSTOMERS_FILE,
            6,
            "src3_customers",
            "invalid_value",
            "customer_birthday",
            "soon,x",
        ),
        (
            CUSTOMERS_FILE,
            7,
            "src3_customers",
            "invalid_value",
            "customer_birthday",
            "customer_birthday,customer_id",
        ),
    ]
    audit_counts = {
        name: tuple(counts) for name, *counts in values(warehouse.read(LANDING_AUDIT))
    }
    expected_counts = {"src3_craftsmen": (1, 2, 1, 1), "src3_customers": (1, 7, 3, 4)}
    assert (
        audit_counts
        == {table.name: (0, 0, 0, 0) for table in SOURCES} | expected_counts
    )
    assert (
        "Landed src3_customers: 1 files, 7 records, 3 loaded, 4 rejected"
        in caplog.messages
    )


def test_defaults_fill_empty_and_missing_fields_without_affecting_rejection(
    make_warehouse, delivery
):
    warehouse = make_warehouse()
    defaults = {
        "customer_name": "?",
        "customer_address": "nowhere",
        "customer_birthday": "2000-01-01",
    }
    land_delivery(warehouse, delivery, [SITE3_CUSTOMERS], defaults)
    assert values(warehouse.read(SITE3_CUSTOMERS), *defaults) == [
        (" ", "nowhere", date(2000, 1, 1)),
        ("?", "nowhere", date(2000, 1, 1)),
        ('Doe, "J."', "nowhere", date(1990, 1, 31)),
    ]
    with pytest.raises(ValueError, match="customer_nmae"):
        land_delivery(warehouse, delivery, [SITE3_CUSTOMERS], {"customer_nmae": "?"})


def test_landing_overwrites_only_target_tables(make_warehouse, delivery):
    warehouse = make_warehouse(
        src3_customers=[make_customer(50)],
        src3_craftsmen=[make_craftsman(50)],
        f_orders=[make_order(1)],
    )
    checked_tables = [
        SITE3_CUSTOMERS,
        SITE3_CRAFTSMEN,
        REJECTED_RECORDS,
        LANDING_AUDIT,
        F_ORDERS,
    ]
    land_delivery(warehouse, delivery)
    after_first_load = collect_tables(warehouse, checked_tables)
    assert [len(after_first_load[table.name]) for table in checked_tables] == [
        3,
        1,
        5,
        6,
        1,
    ]

    land_delivery(warehouse, delivery, [SITE3_CUSTOMERS])
    assert collect_tables(warehouse, checked_tables) == after_first_load
    land_delivery(warehouse, delivery, start_afresh=True)
    assert collect_tables(warehouse, checked_tables) == after_first_load | {
        "f_orders": []
    }


def test_invalid_or_incomplete_delivery_can_be_rejected_atomically(
    make_warehouse, delivery
):
    warehouse = make_warehouse(src3_craftsmen=[make_craftsman(50)])
    for tables, expected_error in (
        (SOURCES, "no file for src1_wide"),
        ([SITE3_CRAFTSMEN, SITE3_CUSTOMERS], "4 of 7"),
    ):
        with pytest.raises(DeliveryRefused, match=expected_error):
            land_delivery(warehouse, delivery, tables, max_rejected_share=0.5)
    assert values(warehouse.read(SITE3_CRAFTSMEN), "craftsman_id") == [(50,)]

    land_delivery(warehouse, delivery, [SITE3_CRAFTSMEN], max_rejected_share=0.5)
    assert values(warehouse.read(SITE3_CRAFTSMEN), "craftsman_id") == [(7,)]


def test_files_and_headers_are_checked_before_landing(spark, scratch, delivery):
    records_df = read_delivery(spark, delivery, scratch)
    assert resolve_files(records_df).collect() == [
        ("none", "none", "complete_src3_customers_old.csv", 1),
        ("source1", "src1_wide", "", 0),
        ("source2", "src2_orders", "", 0),
        ("source2", "src2_products", "", 0),
        ("source3", "src3_craftsmen", CRAFTSMEN_FILE, 2),
        ("source3", "src3_customers", CUSTOMERS_FILE, 7),
        ("source3", "src3_orders", "", 0),
    ]
    assert values(check_headers(extract_file_headers(records_df))) == [
        (
            CRAFTSMEN_FILE,
            "src3_craftsmen",
            "craftsman_name,craftsman_address,craftsman_birthday,craftsman_email",
            "",
            False,
        ),
        (
            CUSTOMERS_FILE,
            "src3_customers",
            "customer_address,customer_email",
            "remark",
            True,
        ),
    ]
