"""Tests for CSV record parsing, compared with Python's csv module. All malformed input is synthetic."""

import csv
import io
import random
import zlib
from contextlib import suppress

import pytest
from pyspark.sql import functions as F

from guildhall.functions.csv import split_fields
from guildhall.plans.landing import land_delivery
from guildhall.queries.workspace import create_empty_warehouse
from guildhall.sources.delivery import read_delivery
from guildhall.streaming.landing import land_arriving_files
from guildhall.tables import REJECTED_RECORDS, SITE3_CRAFTSMEN
from tests.odd_tables import format_csv_record
from tests.support import settings, values


def random_text(rng: random.Random, max_length: int) -> str:
    return "".join(
        rng.choices(
            ['"', '"', ",", ",", "\n", "\r\n", "\\", " ", "a", "я", "🎁"],
            k=rng.randrange(max_length),
        )
    )


def split_records_with_csv_reader(content: str) -> list[str]:
    """Split text into raw records with a strict csv.reader. On a parse error, emit the first line as its own record."""
    lines = content.removesuffix("\n").split("\n")
    records = []
    while lines:
        reader = csv.reader((line + "\n" for line in lines), strict=True)
        line_count = 1
        with suppress(csv.Error):
            next(reader)
            line_count = reader.line_num
        records.append("\n".join(lines[:line_count]).removesuffix("\r"))
        del lines[:line_count]
    return records


@pytest.mark.parametrize("block_bytes", ["64", "128m"])
def test_records_are_independent_of_block_boundaries(
    spark, scratch, tmp_path, block_bytes
):
    rng = random.Random(5)
    rows = [[random_text(rng, 12) for _ in range(3)] for _ in range(40)] + [
        ["x\n" * 150],
        ["y" * 300],
    ] * 2
    noise = "".join(random_text(rng, 30) for _ in rows)
    contents = {
        "unix.csv": "".join(format_csv_record(row) + "\n" for row in rows),
        "windows 100%+.csv": "\r\n".join(
            format_csv_record(row, csv.QUOTE_ALL) for row in rows
        ),
        "stray quotes.csv": 'a,b\n5" nail,x\n1,nail 5"\n\n"two\nlines",y\n' + noise,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": "6",
        },
    ):
        records_df = read_delivery(spark, str(tmp_path), scratch)
    assert values(records_df) == sorted(
        (name, record_no, text)
        for name, content in contents.items()
        for record_no, text in enumerate(split_records_with_csv_reader(content))
    )


@pytest.mark.parametrize("block_bytes", ["1k", "128m"])
@pytest.mark.parametrize("later_name", ["plain", '"quoted, name"'])
@pytest.mark.parametrize("streamed", [False, True])
def test_unclosed_quote_rejects_only_the_malformed_record(
    spark, tmp_path, block_bytes, later_name, streamed
):
    lines = [
        f"{craftsman_id},{later_name if craftsman_id > 900 else 'plain'},e"
        for craftsman_id in range(1, 1_001)
    ]
    lines[10] = '11,plain,"e'
    file_name = "complete_src3_craftsmen_2024.csv"
    warehouse = create_empty_warehouse(spark)
    (tmp_path / file_name).write_text(
        "\n".join(["craftsman_id,craftsman_name,craftsman_email", *lines])
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": "6",
        },
    ):
        if streamed:
            land_arriving_files(
                warehouse, str(tmp_path), SITE3_CRAFTSMEN
            ).awaitTermination()
        else:
            land_delivery(warehouse, str(tmp_path), [SITE3_CRAFTSMEN])
    landed_rows = values(
        warehouse.read(SITE3_CRAFTSMEN), "craftsman_id", "craftsman_email"
    )
    assert landed_rows == [
        (craftsman_id, "e") for craftsman_id in range(1, 1_001) if craftsman_id != 11
    ]
    assert values(warehouse.read(REJECTED_RECORDS)) == [
        (file_name, 11, "src3_craftsmen", "broken_quotes", None, lines[10])
    ]


def test_field_spanning_multiple_blocks_lands_intact(spark, tmp_path):
    address = ("x" * 9_999 + "\n") * 8_000 + 'the "end"'
    warehouse = create_empty_warehouse(spark)
    content = (
        f"craftsman_id,craftsman_address\n{format_csv_record([1, address])}\n2,short\n"
    )
    (tmp_path / "complete_src3_craftsmen_2024.csv").write_text(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        land_delivery(warehouse, str(tmp_path), [SITE3_CRAFTSMEN], max_rejected_share=0)
    landed_df = warehouse.read(SITE3_CRAFTSMEN).select(
        "craftsman_id", F.crc32("craftsman_address")
    )
    assert values(landed_df) == [
        (1, zlib.crc32(address.encode())),
        (2, zlib.crc32(b"short")),
    ]


def test_files_not_matching_glob_are_not_opened(spark, scratch, tmp_path):
    (tmp_path / "needed.csv").write_text("a\n")
    (tmp_path / "damaged.gz").write_text("not an archive")
    assert values(read_delivery(spark, str(tmp_path), scratch, "*.csv")) == [
        ("needed.csv", 0, "a")
    ]


def test_byte_order_mark_is_stripped_from_header(spark, scratch, tmp_path):
    (tmp_path / "marked.csv").write_text("a,b\n1,2\n", encoding="utf-8-sig")
    assert values(read_delivery(spark, str(tmp_path), scratch), "record_text") == [
        ("1,2",),
        ("a,b",),
    ]


def test_empty_directory_returns_no_records(spark, scratch, tmp_path):
    assert read_delivery(spark, str(tmp_path), scratch).isEmpty()


def test_fields_round_trip_through_csv(spark):
    rng = random.Random(6)
    rows = [
        [random_text(rng, 6) for _ in range(rng.randrange(1, 5))] for _ in range(500)
    ]
    rows.append(["", 'a "long" one,\n' * 50_000, ""])
    records = [
        (record_no, format_csv_record(row, record_no % 2))
        for record_no, row in enumerate(rows)
    ]
    assert next(csv.reader(io.StringIO(records[0][1], newline=""))) == rows[0]
    parsed_df = spark.createDataFrame(records, "number int, text string").select(
        "number", split_fields(F.col("text"))
    )
    assert values(parsed_df) == list(enumerate(rows))
