"""Tests for landing into tables discovered from the catalogue. The files and their errors are synthetic."""

import pytest

from guildhall.plans.discovery import land_in_catalogue
from tests.support import values


@pytest.fixture
def catalogue(spark, tmp_path):
    schemas = ("source_new", "source_empty", "other")
    for schema in schemas:
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path / schema}'")
    for table_name in ("source_new.refunds", "source_new.unfed", "other.refunds"):
        spark.sql(
            f"CREATE TABLE {table_name} USING parquet AS SELECT 0 AS `buyer's no`, 'old' AS reason, false AS paid"
        )
    spark.sql(
        "CREATE VIEW source_new.unpaid AS SELECT reason FROM source_new.refunds WHERE NOT paid"
    )
    yield spark.catalog.currentCatalog()
    for schema in schemas:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")


def test_overwrites_only_discovered_tables_using_their_schemas(
    spark, catalogue, tmp_path_factory
):
    input_dir = tmp_path_factory.mktemp("inbox")
    quarantine_dir = str(tmp_path_factory.mktemp("quarantine"))
    (input_dir / "complete_refunds_2024.csv").write_text(
        "paid,reason,buyer's no\ntrue,broken,7\nperhaps,late,8\n"
    )
    for _ in range(2):
        summary_df = land_in_catalogue(spark, catalogue, str(input_dir), quarantine_dir)
        assert [tuple(row) for row in summary_df.collect()] == [
            ("source_empty", None, 0, 0, 0, 0),
            ("source_new", "refunds", 3, 1, 1, 1),
            ("source_new", "unfed", 3, 0, 0, 0),
        ]
        assert values(spark.table("source_new.refunds")) == [(7, "broken", True)]
    assert values(spark.table("source_new.unfed")) == []
    assert values(spark.table("other.refunds")) == [(0, "old", False)]
    rejected_rows = values(
        spark.read.parquet(quarantine_dir).distinct(),
        "file_name",
        "record_no",
        "reason",
        "column_name",
    )
    assert rejected_rows == [("complete_refunds_2024.csv", 2, "invalid_value", "paid")]
