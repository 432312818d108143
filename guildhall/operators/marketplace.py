"""Marketplace-wide reports: category totals, rankings, monthly time series, cohorts and the order backlog.

Every window here runs over rows already aggregated by month, or by month and category, so its size does
not depend on the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from guildhall.functions.dates import month_start, format_period
from guildhall.functions.orders import MONEY_TYPE, has_status, money_or_zero
from guildhall.operators.measures import (
    CRAFTSMAN_MONTH_KEY,
    filter_dated_orders,
    mean,
    report_period,
    with_product,
)

# Aggregation levels of the sales totals, indexed by the grouping id of a cube over month and category.
TOTAL_LEVELS = ("month_category", "month", "category", "all")
CUBE_DIMENSIONS = ["month", "product_type"]


def category_sales_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, sales and exact distinct craftsman and buyer counts by month and category, with all subtotals.

    Two distinct counts in a cube would expand every order to twelve rows. Instead, each order produces one row for
    its craftsman and one for its buyer. Within each total, a person is counted only in their first month and
    category, so the distinct counts become plain sums and the cube runs on a small pre-aggregated table.
    """

    def select_for_level(level_exprs: list[Column]) -> Column:
        return F.get(F.array(*level_exprs), F.grouping_id().cast("int"))

    def count_people(role: str) -> Column:
        return select_for_level(
            [
                F.sum(F.when(F.col("side") == role, F.col(f"new_in_{level}")))
                for level in TOTAL_LEVELS
            ]
        )

    return (
        _aggregate_cube_cells(
            with_product(filter_dated_orders(orders), products, "inner")
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(
            select_for_level([F.lit(level) for level in TOTAL_LEVELS]).alias(
                "total_level"
            ),
            F.sum("orders").alias("count_order"),
            count_people("craftsman").alias("craftsman_count"),
            count_people("customer").alias("customer_count"),
            F.sum("sales").cast(MONEY_TYPE).alias("sales"),
        )
        .select(
            "total_level",
            report_period(),
            "product_type",
            "count_order",
            "craftsman_count",
            "customer_count",
            "sales",
        )
    )


def _aggregate_cube_cells(order_lines: DataFrame) -> DataFrame:
    """Aggregate orders, sales and the number of people first seen at each level, by role, month and category."""
    unpivot_sql = "stack(2, 'craftsman', craftsman_id, 1, product_price, 'customer', customer_id, 0, NULL)"
    sum_aggs = [F.sum("orders").alias("orders"), F.sum("sales").alias("sales")]
    previous_month = F.lag("month").over(
        Window.partitionBy("side", "person").orderBy(*CUBE_DIMENSIONS)
    )
    is_first_seen = {
        "month_category": F.lit(True),
        "month": ~previous_month.eqNullSafe(F.col("month")),
        "category": F.row_number().over(
            Window.partitionBy("side", "person", "product_type").orderBy("month")
        )
        == 1,
        "all": previous_month.isNull(),
    }
    first_seen_columns = {
        f"new_in_{level}": F.when(is_first_seen[level], F.col("person"))
        for level in TOTAL_LEVELS
    }
    return (
        order_lines.select(
            *CUBE_DIMENSIONS,
            F.expr(unpivot_sql).alias("side", "person", "orders", "sales"),
        )
        .groupBy("side", "person", *CUBE_DIMENSIONS)
        .agg(*sum_aggs)
        .repartition("side", "person")
        .withColumns(first_seen_columns)
        .groupBy("side", *CUBE_DIMENSIONS)
        .agg(*sum_aggs, *(F.count(name).alias(name) for name in first_seen_columns))
    )


def _monthly_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    return (
        with_product(filter_dated_orders(orders, "craftsman_id"), products)
        .groupBy(*CRAFTSMAN_MONTH_KEY)
        .agg(F.count("*").alias("count_order"), F.sum("product_price").alias("sales"))
    )


def top_craftsmen(
    orders: DataFrame, craftsmen: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's `top_n` known craftsmen by sales, with their share of all known craftsmen's sales.

    The rank filter is applied separately from the totals, so each task only shuffles its local top N rows.
    """
    sales = (
        _monthly_sales(orders, products)
        .filter(F.col("sales").isNotNull())
        .join(craftsmen.select("craftsman_id", "craftsman_name"), "craftsman_id")
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("sales"), "craftsman_id")
    top_sellers = sales.withColumn(
        "sales_rank", F.row_number().over(rank_window)
    ).filter(F.col("sales_rank") <= top_n)
    monthly_totals = sales.groupBy("month").agg(
        F.sum("sales").cast("double").alias("month_sales")
    )
    return top_sellers.join(monthly_totals, "month").select(
        report_period(),
        "sales_rank",
        "craftsman_id",
        "craftsman_name",
        "sales",
        F.try_divide(F.col("sales").cast("double"), "month_sales").alias("sales_share"),
    )


def _months_until_next_row(month_window: WindowSpec) -> Column:
    """Return an array of months from the row's month up to, but not including, the next row's."""
    last_month = F.coalesce(
        F.add_months(F.lead("month").over(month_window), -1), "month"
    )
    return F.sequence("month", last_month, F.expr("INTERVAL 1 MONTH"))


def build_monthly_sales_series(
    orders: DataFrame, craftsmen: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a gap-filled monthly series from each known craftsman's first order to their last.

    Includes running sales and the month-over-month change.
    """
    month_window = Window.partitionBy("craftsman_id").orderBy("month")
    is_active = F.col("idle_for") == 0
    return (
        _monthly_sales(orders, products)
        .join(craftsmen.select("craftsman_id"), "craftsman_id")
        .withColumn("stretch", _months_until_next_row(month_window))
        .select(
            "craftsman_id",
            "count_order",
            "sales",
            F.posexplode("stretch").alias("idle_for", "month"),
        )
        .withColumns(
            {
                "count_order": F.when(is_active, F.col("count_order")).otherwise(0),
                "sales": money_or_zero(F.when(is_active, F.col("sales"))),
            }
        )
        .select(
            "craftsman_id",
            report_period(),
            "count_order",
            "sales",
            F.sum("sales").over(month_window).cast(MONEY_TYPE).alias("running_sales"),
            (F.col("sales") - F.lag("sales").over(month_window))
            .cast(MONEY_TYPE)
            .alias("sales_change"),
        )
    )


def customer_cohorts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Group customers into cohorts by first order month and report active customers, orders and sales per month.

    `retention` is the share of the cohort that ordered in the month. Months in which it had no orders are omitted.
    """
    cohort_size = F.first("customer_count").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return (
        with_product(filter_dated_orders(orders, "customer_id"), products)
        .groupBy("customer_id", "month")
        .agg(F.count("*").alias("orders"), F.sum("product_price").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("orders").alias("count_order"),
            F.sum("sales").alias("sales"),
        )
        .select(
            format_period("cohort").alias("cohort_period"),
            report_period(),
            F.months_between("month", "cohort").cast("int").alias("months_since_first"),
            "customer_count",
            (F.col("customer_count") / cohort_size).alias("retention"),
            "count_order",
            money_or_zero(F.col("sales")).alias("sales"),
        )
    )


def open_order_backlog(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the count, value and mean age of open orders at the end of each month.

    An order enters the backlog in the month it is created and leaves in the month it is completed. The backlog
    is a running sum of these deltas, which avoids joining each order to every month it spans.
    """
    completion_date = F.when(
        has_status("done"), F.greatest("order_completion_date", "order_created_date")
    )
    cohorts = (
        with_product(filter_dated_orders(orders), products)
        .groupBy(
            F.col("month").alias("entered"), month_start(completion_date).alias("left")
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("product_price").alias("sales"),
            F.sum(F.unix_date("order_created_date")).alias("created_days"),
        )
    )
    measures = ("orders", "sales", "created_days")
    monthly_deltas = (
        cohorts.select(
            *measures, F.expr("stack(2, entered, 1, `left`, -1)").alias("month", "sign")
        )
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.bool_or(F.col("sign") > 0).alias("has_new_orders"),
            *(
                F.sum(F.col(measure) * F.col("sign")).alias(measure)
                for measure in measures
            ),
        )
    )
    month_window = Window.orderBy("month")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_age_days = F.unix_date(F.last_day("month")) * F.col("orders") - F.col(
        "created_days"
    )
    return (
        monthly_deltas.select(
            *(F.sum(measure).over(month_window).alias(measure) for measure in measures),
            _months_until_next_row(month_window).alias("stretch"),
            F.max(F.when(F.col("has_new_orders"), F.col("month")))
            .over(unbounded_window)
            .alias("last_month"),
        )
        .withColumn("month", F.explode("stretch"))
        .filter(F.col("month") <= F.col("last_month"))
        .select(
            report_period(),
            F.col("orders").alias("open_orders"),
            money_or_zero(F.col("sales")).alias("open_sales"),
            mean(total_age_days, F.col("orders")).alias("avg_age_days"),
        )
    )
