"""Tests that job results are unchanged when shuffle output is lost, as happens on executor failure."""

import pytest

from guildhall.plans.landing import land_delivery
from guildhall.queries import landing_sql, sites
from guildhall.queries.workspace import create_empty_warehouse
from guildhall.tables import SITE2_PRODUCTS
from tests.support import assert_matches_sql, settings, write_csv_files


def test_record_assembly_is_deterministic_after_shuffle_loss(
    spark, odd_dir, tmp_path, losing_shuffles
):
    warehouse = create_empty_warehouse(spark)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        land_delivery(warehouse, write_csv_files(odd_dir, tmp_path), [SITE2_PRODUCTS])
    landed_df = warehouse.read(SITE2_PRODUCTS.with_file_name())
    assert_matches_sql(landed_df, landing_sql.LANDED_PRODUCTS, odd_dir)
