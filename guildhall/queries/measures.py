"""Individual monthly metrics per craftsman and marketplace-wide aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from guildhall.operators import marketplace, measures, prices
from guildhall.queries.workspace import AS_OF, reader
from guildhall.sources.scratch import Scratch
from guildhall.tables import (
    D_CRAFTSMEN,
    D_CUSTOMERS,
    D_PRODUCTS,
    F_ORDERS,
    PRODUCT_EXTRACTS,
    SITE1_WIDE,
    SITE2_ORDERS,
)


def monthly_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per craftsman, with the 90% payout and 10% platform fee, as exact decimals."""
    read = reader(spark, data_dir)
    return measures.monthly_money(read(F_ORDERS), read(D_PRODUCTS))


def monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders by craftsman, month and status from raw site 2 data, which contains duplicates."""
    return measures.monthly_status_counts(reader(spark, data_dir)(SITE2_ORDERS))


def monthly_completion_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and mean order completion time in days per craftsman and month."""
    return measures.monthly_completion_days(reader(spark, data_dir)(F_ORDERS))


def monthly_order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per craftsman and month for site 1, where orders have multiple line items."""
    return measures.monthly_order_price(reader(spark, data_dir)(SITE1_WIDE))


def monthly_customer_age(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the mean customer age at `as_of` and the distinct customer count per craftsman and month."""
    read = reader(spark, data_dir)
    return measures.monthly_customer_age(read(F_ORDERS), read(D_CUSTOMERS), as_of)


def monthly_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently ordered product types per craftsman and month, including ties."""
    read = reader(spark, data_dir)
    return measures.monthly_top_categories(read(F_ORDERS), read(D_PRODUCTS))


def category_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, craftsmen, customers and sales by month and category, with subtotals and a grand total."""
    read = reader(spark, data_dir)
    return marketplace.category_sales_totals(read(F_ORDERS), read(D_PRODUCTS))


def top_craftsmen(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each month's top `places` craftsmen by sales and their share of marketplace sales."""
    read = reader(spark, data_dir)
    return marketplace.top_craftsmen(
        read(F_ORDERS), read(D_CRAFTSMEN), read(D_PRODUCTS), places
    )


def craftsman_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per craftsman, with cumulative sales and month-over-month change."""
    read = reader(spark, data_dir)
    return marketplace.build_monthly_sales_series(
        read(F_ORDERS), read(D_CRAFTSMEN), read(D_PRODUCTS)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total value and average age of open orders at each month end."""
    read = reader(spark, data_dir)
    return marketplace.open_order_backlog(read(F_ORDERS), read(D_PRODUCTS))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and sales for customer cohorts defined by first order month."""
    read = reader(spark, data_dir)
    return marketplace.customer_cohorts(read(F_ORDERS), read(D_PRODUCTS))


def sales_at_order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales at current prices with sales at order-date prices, per craftsman and month."""
    read = reader(spark, data_dir)
    price_history_df = Scratch(spark).keep(
        prices.build_price_histories(read(D_PRODUCTS), read(PRODUCT_EXTRACTS))
    )
    return prices.sales_at_order_price(read(F_ORDERS), price_history_df)
