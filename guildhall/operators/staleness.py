"""Determine how a set of changes affects the craftsman report.

Changes are rows returned by `changes.find_changed_rows`: the new version of a record with its `previous` version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.orders import has_status
from guildhall.operators.changes import is_new_or_changed
from guildhall.operators.frames import union_all
from guildhall.operators.measures import (
    CRAFTSMAN_MONTH_KEY,
    filter_dated_orders,
    report_period,
    with_product,
)
from guildhall.tables import CRAFTSMAN, CUSTOMER, DIMENSIONS, ORDER, PRODUCT, EntitySpec

# The attributes of each entity that the craftsman report depends on.
REPORTED_ATTRIBUTES = {
    CRAFTSMAN: CRAFTSMAN.attributes,
    CUSTOMER: ["customer_birthday"],
    PRODUCT: ["product_type", "product_price"],
    ORDER: ORDER.attributes,
}


def filter_report_relevant_changes(changes: DataFrame, entity: EntitySpec) -> DataFrame:
    """Keep only changes that can affect the report. For example, a customer address change invalidates no months."""
    return changes.filter(is_new_or_changed(REPORTED_ATTRIBUTES[entity]))


def apply_changes(
    existing: DataFrame, changes: DataFrame, entity: EntitySpec
) -> DataFrame:
    """Return the entity's rows with the changes upserted by key."""
    unchanged = existing.join(changes.select(entity.key), entity.key, "left_anti")
    return union_all(df.select(*entity.columns) for df in (unchanged, changes))


def get_stale_months(
    orders: DataFrame,
    changes: Mapping[EntitySpec, DataFrame],
    existing_report: DataFrame | None = None,
) -> DataFrame:
    """Return the craftsman months affected by the changes, with a `by_<entity>` flag for each possible cause.

    `orders` must already include the changes. A changed order affects both its current and its previous month;
    a changed craftsman, customer or product affects the month of every order that references it. Orders are
    scanned once for all three dimensions, and not at all if none changed. If no changed craftsman is new, pass
    `existing_report` to look up their months in the stored report instead of scanning the orders.
    """
    affected_dfs = []
    if ORDER in changes:
        versions = (changes[ORDER], changes[ORDER].select("previous.*"))
        affected_dfs += [
            filter_dated_orders(df, "craftsman_id").select(
                *CRAFTSMAN_MONTH_KEY, _cause_flag(ORDER)
            )
            for df in versions
        ]
    changed_keys = {
        entity: changes[entity].select(entity.key, _cause_flag(entity))
        for entity in DIMENSIONS
        if entity in changes
    }
    if CRAFTSMAN in changed_keys and existing_report is not None:
        months = existing_report.select(
            "craftsman_id", F.col("report_period").cast("date").alias("month")
        )
        affected_dfs.append(months.join(changed_keys.pop(CRAFTSMAN), "craftsman_id"))
    if changed_keys:
        flagged_orders = filter_dated_orders(orders, "craftsman_id")
        for entity, ids in changed_keys.items():
            flagged_orders = flagged_orders.join(ids, entity.key, "left")
        cause_columns = [f"by_{entity.name}" for entity in changed_keys]
        affected_dfs.append(
            flagged_orders.filter(F.coalesce(*cause_columns)).select(
                *CRAFTSMAN_MONTH_KEY, *cause_columns
            )
        )

    affected_months = union_all(affected_dfs)
    flags = (
        (
            F.count(cause) > 0 if cause in affected_months.columns else F.lit(False)
        ).alias(cause)
        for cause in (
            f"by_{entity.name}" for entity in (ORDER, PRODUCT, CUSTOMER, CRAFTSMAN)
        )
    )
    return affected_months.groupBy(*CRAFTSMAN_MONTH_KEY).agg(report_period(), *flags)


def _cause_flag(entity: EntitySpec) -> Column:
    return F.lit(True).alias(f"by_{entity.name}")


def filter_orders_by_months(orders: DataFrame, months: DataFrame) -> DataFrame:
    """Return all orders in the given craftsman months.

    The join key uses the last day of the month. If it matched the report's grouping keys, Spark would reuse the
    join's partitioning for the downstream aggregation and would never split a skewed craftsman month.
    """
    month_keys = months.select("craftsman_id", F.last_day("month").alias("month_end"))
    orders = orders.withColumn("month_end", F.last_day("order_created_date"))
    return orders.join(month_keys, ["craftsman_id", "month_end"], "left_semi").drop(
        "month_end"
    )


def compute_key_metrics(
    orders: DataFrame, craftsmen: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute a `figures` struct of order count, done order count and sales per known craftsman and month."""
    metrics = F.struct(
        F.count("*").alias("orders"),
        F.count_if(has_status("done")).alias("done"),
        F.sum("product_price").alias("sales"),
    )
    return (
        with_product(filter_dated_orders(orders, "craftsman_id"), products)
        .groupBy(*CRAFTSMAN_MONTH_KEY)
        .agg(metrics.alias("figures"))
        .join(craftsmen.select("craftsman_id"), "craftsman_id")
    )


def find_restated_metrics(old_metrics: DataFrame, new_metrics: DataFrame) -> DataFrame:
    """Return the craftsman months that differ between two `compute_key_metrics` results, with old and new values."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    comparison_columns = (
        F.col(f"{version}.{metric}").alias(f"{version}_{metric}")
        for metric in ("orders", "done", "sales")
        for version in ("old", "new")
    )
    return (
        old_metrics.withColumnRenamed("figures", "old")
        .join(
            new_metrics.withColumnRenamed("figures", "new"), CRAFTSMAN_MONTH_KEY, "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "craftsman_id",
            report_period(),
            change_type.alias("change_type"),
            *comparison_columns,
        )
    )
