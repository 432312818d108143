"""Audits of stored orders: orphan keys, rule violations, misattributed sales and stalled orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.orders import (
    CLOSED_STATUSES,
    MONEY_TYPE,
    STATUSES,
    normalize_status,
    completion_days,
    has_status,
)
from guildhall.operators.frames import TableReader
from guildhall.operators.measures import with_product
from guildhall.operators.statistics import compute_percentile
from guildhall.sources.scratch import Scratch
from guildhall.tables import F_ORDERS, EntitySpec


def find_orphan_keys(read_table: TableReader, dimension: EntitySpec) -> DataFrame:
    """Find order foreign keys missing from the dimension, and flag those that the next load will supply."""
    key = dimension.key
    source_keys = (
        read_table(dimension.primary_source)
        .select(key)
        .distinct()
        .withColumn("supplied", F.lit(True))
    )
    dimension_keys = read_table(dimension.table).select(key, F.lit(True).alias("known"))
    # Unlike an anti join, an outer join is never pushed below the aggregate, so hot keys are aggregated first.
    return (
        read_table(F_ORDERS)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("order_count"),
            F.min("order_created_date").alias("first_order_date"),
        )
        .join(dimension_keys, key, "left")
        .filter(F.col("known").isNull())
        .join(source_keys, key, "left")
        .select(
            F.lit(dimension.name).alias("entity"),
            F.col(key).alias("entity_id"),
            "order_count",
            "first_order_date",
            F.col("supplied").isNotNull().alias("in_source"),
        )
    )


def order_violation_conditions() -> dict[str, Column]:
    """Map each data quality rule that the report relies on to the condition under which an order violates it."""
    created = F.col("order_created_date")
    completed = F.col("order_completion_date")
    status = F.col("order_status")
    return {
        "no_created_date": created.isNull(),
        "null_reference": F.isnull("product_id")
        | F.isnull("craftsman_id")
        | F.isnull("customer_id"),
        "unknown_status": status.isNull() | ~status.isin(*STATUSES),
        "done_without_completion": has_status("done") & completed.isNull(),
        "completion_without_done": ~has_status("done") & completed.isNotNull(),
        "completed_before_created": completed < created,
    }


def find_rule_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule."""
    violations = F.array(
        *(
            F.when(condition, name)
            for name, condition in order_violation_conditions().items()
        )
    )
    return orders.select("order_id", F.explode(violations).alias("rule_name")).filter(
        F.isnotnull("rule_name")
    )


def find_misattributed_sales(
    orders: DataFrame, catalogue: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders whose craftsman is null or is not the product's maker, per product and craftsman.

    The report does not pay the maker for these orders. The catalogue may list several makers for a product;
    all are valid, and `maker_id` is the lowest id. Products without a listed maker are skipped.
    """
    join_keys = ["product_id", "craftsman_id"]
    valid_pairs = catalogue.select(*join_keys).dropna().distinct()
    makers = valid_pairs.groupBy("product_id").agg(
        F.min("craftsman_id").alias("maker_id")
    )
    unmatched = (
        orders.groupBy(*join_keys)
        .agg(
            F.count("*").alias("count_order"),
            F.min("order_created_date").alias("first_order_date"),
        )
        .join(valid_pairs, join_keys, "left_anti")
    )
    sales = (
        (F.col("count_order") * F.col("product_price")).cast(MONEY_TYPE).alias("sales")
    )
    enriched = with_product(unmatched.join(makers, "product_id"), products)
    return enriched.select(
        *join_keys, "maker_id", "count_order", sales, "first_order_date"
    )


def find_stalled_orders(
    orders: DataFrame,
    products: DataFrame,
    as_of: date,
    percentile: int,
    scratch: Scratch,
) -> DataFrame:
    """Find open orders whose age at `as_of` exceeds `usual_days`, their product type's completion time `percentile`.

    An order is open unless its normalized status is in `CLOSED_STATUSES`; null and unknown statuses count as open.
    Unknown products are grouped under the null type. Orders completed before they were created are excluded from
    the percentile, and a type with no completed orders has no threshold.
    """
    lines = with_product(orders, products)
    percentiles = compute_percentile(
        lines.filter(completion_days() >= 0),
        ["product_type"],
        completion_days(),
        percentile,
    )
    thresholds = scratch.keep(percentiles.toDF("category", "usual_days"))
    return (
        lines.filter(
            ~F.coalesce(normalize_status().isin(*CLOSED_STATUSES), F.lit(False))
        )
        .withColumn("age_days", F.datediff(F.lit(as_of), "order_created_date"))
        .join(thresholds, F.col("product_type").eqNullSafe(F.col("category")))
        .filter(F.col("age_days") > F.col("usual_days"))
        .select(
            "order_id",
            "craftsman_id",
            "order_status",
            "product_type",
            "age_days",
            "usual_days",
        )
    )
