"""Audits of the craftsman report: reconciliation, drift detection and comparison with the legacy report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.dates import NO_PERIOD, month_start, format_period_or_none
from guildhall.functions.orders import money_or_zero
from guildhall.operators.frames import concat_matching_names
from guildhall.operators.measures import (
    CRAFTSMAN_MONTH_KEY,
    status_count_conditions,
    with_product,
)
from guildhall.tables import CRAFTSMAN_REPORT

REPORT_KEY = list(CRAFTSMAN_REPORT.key)

# Relative tolerance for comparing floating-point values.
ROUNDING_TOLERANCE = 1e-13


def reconcile_report(
    orders: DataFrame, craftsmen: DataFrame, products: DataFrame
) -> DataFrame:
    """Total the fact table's orders and sales per month, split by whether the craftsman report includes them."""
    known_craftsmen = craftsmen.select("craftsman_id", F.lit(True).alias("known"))
    is_reported = F.col("known").isNotNull() & F.col("month").isNotNull()
    return (
        with_product(orders, products)
        .withColumn("month", month_start("order_created_date"))
        .groupBy(*CRAFTSMAN_MONTH_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.isnull("product_price")).alias("unpriced"),
            F.sum("product_price").alias("sales"),
        )
        .join(known_craftsmen, "craftsman_id", "left")
        .groupBy("month")
        .agg(
            format_period_or_none("month").alias("report_period"),
            F.sum("orders").alias("fact_orders"),
            F.sum(F.when(is_reported, F.col("orders")).otherwise(0)).alias(
                "reported_orders"
            ),
            F.sum(F.when(is_reported, F.col("unpriced")).otherwise(0)).alias(
                "unpriced_orders"
            ),
            F.count_if(is_reported).alias("report_rows"),
            money_or_zero(F.sum(F.when(is_reported, F.col("sales")))).alias(
                "reported_sales"
            ),
            money_or_zero(F.sum(F.when(~is_reported, F.col("sales")))).alias(
                "unreported_sales"
            ),
        )
        .drop("month")
    )


def detect_report_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare a stored report with a rebuilt one and return its 'missing', 'surplus' and 'outdated' rows."""
    value_columns = [
        column for column in CRAFTSMAN_REPORT.columns if column not in REPORT_KEY
    ]
    old, new = F.col("stored"), F.col("rebuilt")

    def has_changed(column: str) -> Column:
        not_equal = ~old[column].eqNullSafe(new[column])
        if CRAFTSMAN_REPORT.types[column] != "double":
            return not_equal
        return F.coalesce(
            F.abs(old[column] - new[column]) > ROUNDING_TOLERANCE * F.abs(new[column]),
            not_equal,
        )

    drift = (
        F.when(old.isNull(), "missing")
        .when(new.isNull(), "surplus")
        .otherwise("outdated")
    )
    changed_columns = F.when(
        drift == "outdated",
        concat_matching_names(
            {column: has_changed(column) for column in value_columns}
        ),
    )
    return (
        stored.select(*REPORT_KEY, F.struct(*value_columns).alias("stored"))
        .join(
            rebuilt.select(*REPORT_KEY, F.struct(*value_columns).alias("rebuilt")),
            REPORT_KEY,
            "full",
        )
        .select(
            *REPORT_KEY, drift.alias("drift"), changed_columns.alias("outdated_columns")
        )
        .filter(~F.col("outdated_columns").eqNullSafe(""))
    )


def compare_with_legacy_report(
    report: DataFrame, distinct_legacy_rows: DataFrame
) -> DataFrame:
    """Count the rows in both reports and the craftsmen affected by each legacy quirk, per month.

    Legacy rows for undated orders have no match in the current report and are counted under the period 'none'.
    """
    status_counts = F.array(*status_count_conditions())
    legacy = distinct_legacy_rows.groupBy(*REPORT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("top_categories"),
        F.max("median_time_order_completed").alias("mean_days"),
        *(F.max(name).alias(name) for name in status_count_conditions()),
    )
    current = report.select(
        *REPORT_KEY, "median_time_order_completed", status_counts.alias("true_counts")
    )
    return (
        legacy.join(current, REPORT_KEY, "left")
        .groupBy(F.coalesce("report_period", F.lit(NO_PERIOD)).alias("report_period"))
        .agg(
            F.count("true_counts").alias("report_rows"),
            F.sum("copies").alias("legacy_rows"),
            F.count_if(status_counts != F.col("true_counts")).alias(
                "other_status_counts"
            ),
            F.count_if(
                F.col("mean_days") != F.col("median_time_order_completed")
            ).alias("other_completion_times"),
            F.count_if(F.col("top_categories") > 1).alias("tied_top_categories"),
        )
    )
