"""Monthly craftsman and customer reports.

Orders are scanned once and joined to each dimension once. Each task then pre-aggregates its orders to sums and
counts per person, month, category and completion time, from which all metrics are derived. The rows one task
receives for a month are bounded by categories times durations, regardless of order volume. Names and addresses
are joined last, after aggregating to one row per month, so they are never shuffled with the orders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.functions.dates import format_period
from guildhall.functions.orders import (
    CRAFTSMAN_SHARE,
    DAYS_PER_YEAR,
    PLATFORM_SHARE,
    STATUSES,
    completion_days,
    has_status,
)
from guildhall.operators.frames import alias_columns, repeat_rows, union_all
from guildhall.operators.measures import (
    CRAFTSMAN_MONTH_KEY,
    status_count_conditions,
    filter_dated_orders,
    filter_top_categories,
    mean,
    report_period,
    with_customer_age,
    with_product,
)
from guildhall.operators.statistics import most_frequent_value, middle_value
from guildhall.tables import CRAFTSMAN_REPORT, CUSTOMER_REPORT


def craftsman_report(
    orders: DataFrame,
    craftsmen: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    as_of: date,
    grain: str = "month",
) -> DataFrame:
    """Build one row per known craftsman and month, quarter or year with dated orders; ages are computed at `as_of`.

    Orders for unknown products are counted but have no price or category, and orders from
    unknown customers have no age.
    """
    status_aggs = {
        name: F.count_if(condition)
        for name, condition in status_count_conditions().items()
    }
    lines = _enrich_craftsman_orders(orders, customers, products, as_of).withColumn(
        "start", F.trunc("order_created_date", grain)
    )
    return (
        _aggregate_order_lines(
            lines,
            ["craftsman_id", "start"],
            _sales_aggregates() | _age_aggregates() | status_aggs,
        )
        .withColumns(_craftsman_metrics())
        .join(craftsmen, "craftsman_id")
        .withColumn("report_period", format_period("start", grain))
        .select(*CRAFTSMAN_REPORT.columns)
    )


def build_customer_report(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one row per known customer and month with dated orders, mirroring the craftsman report.

    A bulk buyer may order from any number of craftsmen, so the top craftsman is computed in a separate aggregation.
    """
    keys = ["customer_id", "month"]
    aggs = _sales_aggregates() | {"count_order_done": F.count_if(has_status("done"))}
    top_craftsmen = (
        filter_dated_orders(orders, "customer_id", "craftsman_id")
        .groupBy(*keys, "craftsman_id")
        .count()
        .groupBy(*keys)
        .agg(most_frequent_value("craftsman_id", "count").alias("top_craftsman_id"))
    )
    return (
        _aggregate_order_lines(
            with_product(_dated_orders_with_duration(orders, "customer_id"), products),
            keys,
            aggs,
        )
        .join(top_craftsmen, keys, "left")
        .withColumns(
            _sales_metrics() | {"customer_money": F.col("sales").cast("double")}
        )
        .join(customers, "customer_id")
        .withColumn("report_period", report_period())
        .select(*CUSTOMER_REPORT.columns)
    )


def build_legacy_report(
    orders: DataFrame,
    craftsmen: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build the craftsman report with the legacy report's quirks, for parity checks during a migration.

    Each monthly row is duplicated per order and per tied top category. Status counts are 0 or 1,
    'not done' means the literal status, and the 'median' is a mean. An undated order produces a row with null
    metrics. Duplicates are generated last from a count, which avoids joining back to the orders.
    """
    return repeat_rows(
        build_distinct_legacy_rows(orders, craftsmen, customers, products, as_of),
        "copies",
    )


def build_distinct_legacy_rows(
    orders: DataFrame,
    craftsmen: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the distinct rows of `build_legacy_report`, each with its occurrence count in `copies`."""
    status_aggs = {
        f"count_order_{status}": F.count_if(has_status(status)) for status in STATUSES
    }
    duration_aggs = {"total_days": F.sum("days"), "timed_orders": F.count("days")}
    aggs = _sales_aggregates() | _age_aggregates() | status_aggs | duration_aggs
    month_window = Window.partitionBy(*CRAFTSMAN_MONTH_KEY)
    categories = (
        _enrich_craftsman_orders(orders, customers, products, as_of)
        .groupBy(*CRAFTSMAN_MONTH_KEY, "product_type")
        .agg(_category_count(), *alias_columns(aggs))
        .withColumns({name: F.sum(name).over(month_window) for name in aggs})
    )
    monthly = filter_top_categories(categories, CRAFTSMAN_MONTH_KEY).withColumns(
        _craftsman_metrics()
        | {name: F.least(name, F.lit(1)) for name in status_aggs}
        | {
            "median_time_order_completed": mean(
                F.col("total_days"), F.col("timed_orders")
            ),
            "top_product_category": F.col("product_type"),
            "report_period": report_period(),
            "copies": F.col("count_order"),
        }
    )
    undated = (
        orders.filter(F.isnull("order_created_date"))
        .groupBy("craftsman_id")
        .agg(F.count("*").alias("copies"))
    )
    return (
        union_all([monthly, undated])
        .join(craftsmen, "craftsman_id")
        .select(*CRAFTSMAN_REPORT.columns, "copies")
    )


def _dated_orders_with_duration(orders: DataFrame, key_column: str) -> DataFrame:
    """Keep dated orders with a non-null `key_column`, and add their completion time as `days`."""
    return filter_dated_orders(orders, key_column).withColumn("days", completion_days())


def _enrich_craftsman_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    return with_product(
        with_customer_age(
            _dated_orders_with_duration(orders, "craftsman_id"), customers, as_of
        ),
        products,
    )


def _aggregate_order_lines(
    lines: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Compute the additive `aggs`, the most ordered category and the median completion time per group.

    The window shuffles by `keys`, and the later aggregations reuse that partitioning without another shuffle.
    """
    sums = [F.sum(name).alias(name) for name in aggs]
    return (
        lines.groupBy(*keys, "product_type", "days")
        .agg(_category_count(), *alias_columns(aggs))
        .withColumn("middle", middle_value(keys, "days", "count_order"))
        .groupBy(*keys, "product_type")
        .agg(
            F.sum("category_count").alias("category_count"),
            F.min("middle").alias("lower_middle"),
            F.max("middle").alias("upper_middle"),
            *sums,
        )
        .groupBy(*keys)
        .agg(
            most_frequent_value("product_type", "category_count").alias(
                "top_product_category"
            ),
            ((F.min("lower_middle") + F.max("upper_middle")) / 2).alias(
                "median_time_order_completed"
            ),
            *sums,
        )
    )


def _category_count() -> Column:
    """Count orders for known products. Unknown products are grouped under the null type but are not counted."""
    return F.count("product_known").alias("category_count")


def _sales_aggregates() -> dict[str, Column]:
    return {
        "count_order": F.count("*"),
        "sales": F.sum("product_price"),
        "priced_orders": F.count("product_price"),
    }


def _age_aggregates() -> dict[str, Column]:
    return {"total_age_days": F.sum("age_days"), "aged_orders": F.count("age_days")}


def _sales_metrics() -> dict[str, Column]:
    return {
        "platform_money": (F.col("sales") * F.lit(PLATFORM_SHARE)).cast("double"),
        "avg_price_order": mean(F.col("sales"), F.col("priced_orders")),
    }


def _craftsman_metrics() -> dict[str, Column]:
    return _sales_metrics() | {
        "craftsman_money": (F.col("sales") * F.lit(CRAFTSMAN_SHARE)).cast("double"),
        "avg_age_customer": mean(F.col("total_age_days"), F.col("aged_orders"))
        / DAYS_PER_YEAR,
    }
