"""Point-in-time pricing of orders as of their creation date. The report uses current prices instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildhall.functions.orders import CRAFTSMAN_SHARE, money_or_zero
from guildhall.operators.frames import union_all
from guildhall.operators.measures import (
    CRAFTSMAN_MONTH_KEY,
    filter_dated_orders,
    report_period,
)
from guildhall.tables import PRODUCT


def build_price_histories(products: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return each known product's `current_price` and chronological `prices`, each effective from load time `since`.

    Ties on load time go to the stored product, then to the greatest version. Loads that leave the price unchanged
    add no entry, so the array only grows with the number of price changes.
    """
    versions = union_all(
        [
            products.withColumn("stored", F.lit(True)),
            extracts.withColumn("stored", F.lit(False)),
        ]
    )
    window = Window.partitionBy("product_id").orderBy("since")
    price = F.col("state.product_price")
    is_unchanged = (F.row_number().over(window) > 1) & price.eqNullSafe(
        F.lag(price).over(window)
    )
    price_change = F.when(~F.col("repeats"), F.struct("since", price.alias("price")))
    return (
        versions.filter(F.isnotnull("product_id"))
        .groupBy("product_id", F.col("load_dttm").alias("since"))
        .agg(F.max(F.struct("stored", *PRODUCT.attributes)).alias("state"))
        .withColumn("repeats", is_unchanged)
        .groupBy("product_id")
        .agg(
            F.bool_or("state.stored").alias("known"),
            F.max(F.when(F.col("state.stored"), price)).alias("current_price"),
            F.sort_array(F.collect_list(price_change)).alias("prices"),
        )
        .filter("known")
        .drop("known")
    )


def sales_at_order_price(orders: DataFrame, price_histories: DataFrame) -> DataFrame:
    """Compute sales at order-date and current prices, and the payout correction, per craftsman and month.

    An order that predates its product's first version gets that version's price. The stored `price_histories` have
    one row per product, so this as-of lookup is an equi-join in which Spark can split skewed partitions.
    """
    order_day_start = F.col("order_created_date").cast("timestamp_ntz")
    price_index = F.size(
        F.filter("prices", lambda entry: entry.since <= order_day_start)
    )
    historic_price = F.col("historic_price")
    current_price = F.col("current_price")
    sales_diff = F.col("historic_sales") - F.col("current_sales")
    return (
        filter_dated_orders(orders, "craftsman_id")
        .join(price_histories, "product_id")
        .withColumn(
            "historic_price",
            F.element_at("prices", F.greatest(price_index, F.lit(1))).price,
        )
        .groupBy(*CRAFTSMAN_MONTH_KEY)
        .agg(
            report_period(),
            F.count("*").alias("count_order"),
            F.count_if(~historic_price.eqNullSafe(current_price)).alias(
                "repriced_orders"
            ),
            money_or_zero(F.sum(historic_price)).alias("historic_sales"),
            money_or_zero(F.sum(current_price)).alias("current_sales"),
        )
        .withColumn(
            "craftsman_correction", (sales_diff * CRAFTSMAN_SHARE).cast("decimal(24,3)")
        )
        .drop("month")
    )
