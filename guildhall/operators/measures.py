"""Individual monthly craftsman metrics and the transformations they share with the reports.

Dimension joins have no hints: Spark broadcasts a dimension that it knows to be small, and
otherwise splits skewed product and customer partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.functions.dates import month_start, format_period
from guildhall.functions.orders import (
    CRAFTSMAN_SHARE,
    DAYS_PER_YEAR,
    PLATFORM_SHARE,
    PROGRESS_STATUSES,
    completion_days,
    has_status,
)
from guildhall.operators.statistics import compute_median_and_mean

CRAFTSMAN_MONTH_KEY = ["craftsman_id", "month"]


def filter_dated_orders(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Keep orders with a non-null creation date and `required_columns`, and add the creation `month`."""
    for column in ("order_created_date", *required_columns):
        orders = orders.filter(F.col(column).isNotNull())
    return orders.withColumn("month", month_start("order_created_date"))


def report_period() -> Column:
    return format_period("month").alias("report_period")


def with_product(
    orders: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the product's type and price, and `product_known`, which is null for an unknown product."""
    product_lookup = products.select(
        "product_id",
        "product_type",
        "product_price",
        F.lit(True).alias("product_known"),
    )
    return orders.join(product_lookup, "product_id", how)


def with_customer_age(
    orders: DataFrame, customers: DataFrame, as_of: date, how: str = "left"
) -> DataFrame:
    """Add `age_days`. Integer days sum exactly, so the mean age does not depend on row order."""
    ages = customers.select(
        "customer_id", F.datediff(F.lit(as_of), "customer_birthday").alias("age_days")
    )
    return orders.join(ages, "customer_id", how)


def mean(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("double"), count)


def status_count_conditions() -> dict[str, Column]:
    """Map each status count column in the report to the condition an order must meet to be counted."""
    conditions = {
        f"count_order_{status}": has_status(status) for status in PROGRESS_STATUSES
    }
    return conditions | {"count_order_not_done": ~has_status("done")}


def filter_top_categories(categories: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows with the highest `category_count` in each group. Expects one row per group and category."""
    max_count = F.max("category_count").over(Window.partitionBy(*keys))
    return (
        categories.withColumn("highest", max_count)
        .filter("category_count = highest")
        .drop("highest")
    )


def monthly_money(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sum sales per craftsman and month, and split them exactly between the craftsman and the platform."""
    return (
        with_product(filter_dated_orders(orders, "craftsman_id"), products, "inner")
        .groupBy(*CRAFTSMAN_MONTH_KEY)
        .agg(F.sum("product_price").alias("sales"))
        .select(
            "craftsman_id",
            report_period(),
            "sales",
            (F.col("sales") * F.lit(CRAFTSMAN_SHARE)).alias("craftsman_money"),
            (F.col("sales") * F.lit(PLATFORM_SHARE)).alias("platform_money"),
        )
    )


def monthly_status_counts(order_rows: DataFrame) -> DataFrame:
    """Count distinct orders per craftsman, month and status. The input may have several rows per order.

    Each order is first aggregated to one row of flags. Six distinct counts would instead send every row
    through the shuffle six times.
    """
    conditions = status_count_conditions()
    return (
        filter_dated_orders(order_rows, "craftsman_id", "order_id")
        .groupBy(*CRAFTSMAN_MONTH_KEY, "order_id")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy(*CRAFTSMAN_MONTH_KEY)
        .agg(
            F.count("*").alias("count_order"),
            *(F.count_if(name).alias(name) for name in conditions),
        )
        .select("craftsman_id", report_period(), "count_order", *conditions)
    )


def monthly_completion_days(orders: DataFrame) -> DataFrame:
    """Compute the exact median and mean completion time in days per craftsman and month."""
    return compute_median_and_mean(
        filter_dated_orders(orders, "craftsman_id"),
        CRAFTSMAN_MONTH_KEY,
        completion_days(),
    ).select(
        "craftsman_id",
        report_period(),
        F.col("count").alias("done_orders"),
        F.col("median").alias("median_days"),
        F.col("mean").alias("avg_days"),
    )


def monthly_order_price(order_lines: DataFrame) -> DataFrame:
    """Compute the mean order total per craftsman and month from priced order lines, which may contain duplicates."""
    return (
        filter_dated_orders(order_lines, "craftsman_id", "order_id", "product_id")
        .groupBy(*CRAFTSMAN_MONTH_KEY, "order_id", "product_id")
        .agg(F.max("product_price").alias("price"))
        .groupBy(*CRAFTSMAN_MONTH_KEY, "order_id")
        .agg(F.count("*").alias("lines"), F.sum("price").alias("amount"))
        .groupBy(*CRAFTSMAN_MONTH_KEY)
        .agg(
            F.count("*").alias("count_order"),
            F.sum("lines").alias("line_count"),
            mean(F.sum("amount"), F.count("amount")).alias("avg_price_order"),
        )
        .select(
            "craftsman_id",
            report_period(),
            "count_order",
            "line_count",
            "avg_price_order",
        )
    )


def monthly_customer_age(
    orders: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute the order-weighted mean customer age and the customer count per craftsman and month."""
    order_counts = (
        filter_dated_orders(orders, "craftsman_id")
        .groupBy(*CRAFTSMAN_MONTH_KEY, "customer_id")
        .count()
    )
    total_age_days = F.sum(F.col("age_days") * F.col("count"))
    orders_with_age = F.sum(F.when(F.isnotnull("age_days"), F.col("count")))
    return (
        with_customer_age(order_counts, customers, as_of, "inner")
        .groupBy(*CRAFTSMAN_MONTH_KEY)
        .agg(
            (mean(total_age_days, orders_with_age) / DAYS_PER_YEAR).alias(
                "avg_age_customer"
            ),
            F.count("*").alias("customer_count"),
        )
        .select("craftsman_id", report_period(), "avg_age_customer", "customer_count")
    )


def monthly_top_categories(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the most ordered product types per craftsman and month, including ties."""
    categories = (
        with_product(filter_dated_orders(orders, "craftsman_id"), products, "inner")
        .groupBy(*CRAFTSMAN_MONTH_KEY, "product_type")
        .agg(F.count("*").alias("category_count"))
    )
    return filter_top_categories(categories, CRAFTSMAN_MONTH_KEY).select(
        "craftsman_id", report_period(), "product_type", "category_count"
    )
