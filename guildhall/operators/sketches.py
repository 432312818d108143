"""Approximate aggregations using mergeable sketches, for metrics whose exact computation shuffles too much data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildhall.functions.dates import format_period
from guildhall.functions.orders import completion_days
from guildhall.operators.measures import (
    CRAFTSMAN_MONTH_KEY,
    filter_dated_orders,
    report_period,
    with_product,
)

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# 2^14 registers give a standard error of 0.8%. A sketch of a few buyers takes only a few bytes.
BUYER_SKETCH_LG_CONFIG_K = 14
# Number of groups in which the scan's frequent-items sketches are merged in parallel.
SUMMARY_GROUPS = 32


def estimate_completion_percentiles(
    orders: DataFrame, products: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate completion time quantiles per month and category, with a relative rank error of at most 1/`accuracy`."""
    completed = (
        filter_dated_orders(orders)
        .withColumn("days", completion_days())
        .filter(F.col("days").isNotNull())
    )
    return (
        with_product(completed, products, "inner")
        .groupBy("month", "product_type")
        .agg(
            F.count("*").alias("done_orders"),
            F.percentile_approx("days", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .select(
            report_period(),
            "product_type",
            "done_orders",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def build_monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of `buyers` per craftsman and month."""
    return (
        filter_dated_orders(orders, "craftsman_id", "customer_id")
        .groupBy(*CRAFTSMAN_MONTH_KEY)
        .agg(
            F.count("*").alias("count_order"),
            F.hll_sketch_agg("customer_id", BUYER_SKETCH_LG_CONFIG_K).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per craftsman by month, year and 'all', from `build_monthly_buyer_sketches` alone."""
    monthly = sketches.select(
        "craftsman_id",
        format_period("month").alias("report_period"),
        "count_order",
        "buyers",
    )
    rollup_periods = F.explode(F.array(format_period("month", "year"), F.lit("all")))
    rollups = (
        sketches.withColumn("report_period", rollup_periods)
        .groupBy("craftsman_id", "report_period")
        .agg(
            F.sum("count_order").alias("count_order"),
            F.hll_union_agg("buyers").alias("buyers"),
        )
    )
    estimate = F.least(F.hll_sketch_estimate("buyers"), "count_order")
    return (
        monthly.unionByName(rollups)
        .withColumn("approx_customers", estimate)
        .drop("buyers")
    )


def find_bestsellers(
    orders: DataFrame, products: DataFrame, one_in: int = 500
) -> DataFrame:
    """Find products that account for at least 1/`one_in` of all orders.

    The first scan finds a bounded set of candidates with no false negatives. The second scan counts each
    candidate separately and all other products as one group, so neither scan shuffles a row per product. The
    result has at most `one_in` rows, so it is safe to broadcast.
    """
    product_ids = orders.select("product_id").filter(F.col("product_id").isNotNull())
    candidates = _find_frequent_candidates(product_ids, one_in)
    candidate_id = F.when(
        F.expr(f"product_id IN ({', '.join(map(str, candidates)) or 'NULL'})"),
        F.col("product_id"),
    )
    bestsellers = (
        product_ids.groupBy(candidate_id.alias("product_id"))
        .agg(F.count("*").alias("approx_orders"))
        .withColumn("all_orders", F.sum("approx_orders").over(Window.partitionBy()))
        .filter(
            F.isnotnull("product_id")
            & (F.col("approx_orders") * one_in >= F.col("all_orders"))
        )
    )
    product_details = products.join(F.broadcast(bestsellers), "product_id", "left_semi")
    return bestsellers.join(F.broadcast(product_details), "product_id", "left").select(
        "product_id", "product_name", "product_type", "approx_orders"
    )


def _find_frequent_candidates(product_ids: DataFrame, one_in: int) -> list[int]:
    """Return up to 2 * `one_in` candidate product ids per group of partitions.

    A product that reaches the frequency threshold overall must also reach it in at least one group.
    """
    # Tracking this many products keeps the sketch error below half the frequency threshold.
    top_k = F.expr(f"approx_top_k(product_id, {2 * one_in}, {8 * one_in})")
    frequent_items = (
        product_ids.withColumn("tasks", F.spark_partition_id() % SUMMARY_GROUPS)
        .groupBy("tasks")
        .agg(F.count("*").alias("orders"), top_k.alias("top"))
        .select("orders", F.inline("top"))
        .filter(F.col("count") * 2 * one_in >= F.col("orders"))
    )
    return sorted({row.item for row in frequent_items.collect()})
