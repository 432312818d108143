"""Derive status periods, status transitions and daily change counts from site 3's order log."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.functions.dates import month_start, seconds_between
from guildhall.functions.orders import (
    OPEN_STATUSES,
    PROGRESS_STATUSES,
    STATUSES,
    normalize_status,
    has_status,
)
from guildhall.operators.measures import report_period
from guildhall.operators.statistics import compute_median_and_mean

STATUS_CHANGE_KEY = ["order_id", "order_status", "changed_at"]
ORDER_HOUR_KEY = ["order_id", "hour"]
LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"

# Maps each status after the first to the order stage that it ends.
STAGES = {"in_progress": "waiting", "delivery": "making", "done": "shipping"}


def _filter_valid_entries(log: DataFrame) -> DataFrame:
    return log.filter(
        F.isnotnull("order_id")
        & F.isnotnull("order_status")
        & F.isnotnull("changed_at")
    )


def build_status_periods(log: DataFrame) -> DataFrame:
    """Return one row per order and contiguous status period, numbered from 1. The last has a null `valid_to`.

    Ties on `changed_at` resolve to the maximum status. To handle skew, each order's log is processed in hourly
    buckets linked by one summary row per hour, so no task has to sort all entries of a very large order log.
    """
    hour_bucket = F.unix_date(F.col("changed_at").cast("date")) * 24 + F.hour(
        "changed_at"
    )
    transitions = _find_hourly_transitions(
        _filter_valid_entries(log)
        .select(*STATUS_CHANGE_KEY, hour_bucket.alias("hour"))
        .filter(F.isnotnull("hour"))
    )
    return (
        transitions.join(_link_hour_buckets(transitions), ORDER_HOUR_KEY)
        .filter(F.col("move_no") > F.col("carried_over"))
        .select(
            "order_id",
            (F.col("periods_before") + F.col("move_no") - F.col("carried_over"))
            .cast("int")
            .alias("period_no"),
            "order_status",
            F.col("changed_at").alias("valid_from"),
            F.coalesce("next_move", "next_period").alias("valid_to"),
        )
    )


def _find_hourly_transitions(entries: DataFrame) -> DataFrame:
    """Return the status transitions within each hour bucket, with `status_before` and the `next_move` timestamp."""
    hour_window = Window.partitionBy(*ORDER_HOUR_KEY).orderBy("changed_at")
    return (
        entries.groupBy(*ORDER_HOUR_KEY, "changed_at")
        .agg(F.max("order_status").alias("order_status"))
        .withColumn("status_before", F.lag("order_status").over(hour_window))
        .filter(~F.col("order_status").eqNullSafe(F.col("status_before")))
        .withColumns(
            {
                "move_no": F.row_number().over(hour_window),
                "next_move": F.lead("changed_at").over(hour_window),
            }
        )
    )


def _link_hour_buckets(transitions: DataFrame) -> DataFrame:
    """For each order and hour, count the periods started earlier and find the first period start in a later hour.

    `carried_over` is 1 if the hour's first transition only repeats the status that the order was already in.
    """
    order_window = Window.partitionBy("order_id").orderBy("hour")
    later_hours_window = (
        Window.partitionBy("order_id")
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_over = F.col("first_status").eqNullSafe(
        F.lag("last_status").over(order_window)
    )
    period_count = F.col("moves") - F.col("carried_over")
    first_period_start = F.when(
        F.col("carried_over") == 1, F.col("second_move")
    ).otherwise(F.col("first_move"))
    return (
        transitions.groupBy("order_id", "hour")
        .agg(
            F.count("*").alias("moves"),
            F.min("changed_at").alias("first_move"),
            F.min(F.when(F.isnotnull("status_before"), F.col("changed_at"))).alias(
                "second_move"
            ),
            F.min_by("order_status", "changed_at").alias("first_status"),
            F.max_by("order_status", "changed_at").alias("last_status"),
        )
        .withColumn("carried_over", carried_over.cast("int"))
        .select(
            "order_id",
            "hour",
            "carried_over",
            (F.sum(period_count).over(order_window) - period_count).alias(
                "periods_before"
            ),
            F.min(first_period_start).over(later_hours_window).alias("next_period"),
        )
    )


def summarise_status_transitions(periods: DataFrame) -> DataFrame:
    """Count transitions per month and status pair, with the median whole hours spent in the previous status.

    `periods` is the stored output of `build_status_periods`. A transition is regular if it advances to the next
    status or cancels an open order. Irregular transitions show where a site skips or reverts a step.
    """
    keys = ["month", "from_status", "to_status"]
    next_periods = periods.select(
        "order_id", (F.col("period_no") - 1).alias("period_no"), "order_status"
    )
    transitions = (
        periods.withColumnRenamed("order_status", "from_status")
        .join(
            next_periods.withColumnRenamed("order_status", "to_status"),
            ["order_id", "period_no"],
        )
        .withColumn("month", month_start(F.col("valid_to").cast("date")))
    )
    regular_transitions = [
        *pairwise(PROGRESS_STATUSES),
        *((status, "not_done") for status in OPEN_STATUSES),
    ]
    return compute_median_and_mean(
        transitions, keys, F.floor(seconds_between("valid_from", "valid_to") / 3600)
    ).select(
        report_period(),
        "from_status",
        "to_status",
        F.array("from_status", "to_status")
        .isin([F.lit(list(pair)) for pair in regular_transitions])
        .alias("is_regular"),
        F.col("count").alias("move_count"),
        F.col("median").alias("median_hours"),
    )


def build_order_milestones(log: DataFrame) -> DataFrame:
    """Return one row per order with the first timestamp of each normalised status and stage durations in hours.

    A duration is null if the stage's start or end is missing, and negative if the end precedes the start.
    """
    milestones = (
        F.min(F.when(has_status(status), F.col("changed_at"))).alias(f"{status}_at")
        for status in STATUSES
    )
    stage_durations = {
        f"{STAGES[end]}_hours": seconds_between(f"{start}_at", f"{end}_at") / 3600
        for start, end in pairwise(PROGRESS_STATUSES)
    }
    entries = _filter_valid_entries(log).withColumn("order_status", normalize_status())
    return entries.groupBy("order_id").agg(*milestones).withColumns(stage_durations)


def deduplicate_status_changes(log: DataFrame) -> DataFrame:
    """Return one row per status change, keeping the earliest `received_at`."""
    return (
        _filter_valid_entries(log)
        .groupBy(*STATUS_CHANGE_KEY)
        .agg(F.min("received_at").alias("received_at"))
    )


def find_new_or_earlier_arrivals(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming changes that are new or were received before the stored arrival time, `known_since`.

    `incoming` is the output of `deduplicate_status_changes`.
    """
    matched = deduplicate_status_changes(
        existing.join(incoming, STATUS_CHANGE_KEY, "left_semi")
    )
    return incoming.join(
        matched.withColumnRenamed("received_at", "known_since"),
        STATUS_CHANGE_KEY,
        "left",
    ).filter(F.isnull("known_since") | (F.col("received_at") < F.col("known_since")))


def update_daily_counts(counts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Apply the output of `find_new_or_earlier_arrivals` to the daily counts.

    An earlier arrival can reclassify a late change as on time.
    """

    def late_flag(arrival_column: str) -> Column:
        return F.when(
            F.col(arrival_column)
            > F.col("changed_at") + F.expr(LATE_ARRIVAL_THRESHOLD),
            1,
        ).otherwise(0)

    deltas = arrivals.select(
        F.col("changed_at").cast("date").alias("change_date"),
        "order_status",
        F.isnull("known_since").cast("bigint").alias("change_count"),
        (late_flag("received_at") - late_flag("known_since")).alias("late_count"),
    )
    return (
        counts.unionByName(deltas)
        .groupBy("change_date", "order_status")
        .agg(
            F.sum("change_count").alias("change_count"),
            F.sum("late_count").alias("late_count"),
        )
    )
