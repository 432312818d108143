"""Order-level business rules: statuses, completion time and revenue split."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order lifecycle statuses, plus the status of an abandoned order.
PROGRESS_STATUSES = ("created", "in_progress", "delivery", "done")
OPEN_STATUSES = PROGRESS_STATUSES[:-1]
CLOSED_STATUSES = ("done", "not_done")
STATUSES = (*PROGRESS_STATUSES, "not_done")

# Revenue split between the craftsman and the platform.
CRAFTSMAN_SHARE = Decimal("0.9")
PLATFORM_SHARE = Decimal("0.1")

DAYS_PER_YEAR = 365.25
MONEY_TYPE = "decimal(22,2)"


def normalize_status() -> Column:
    """Normalize the order status to the warehouse format, e.g. ' In Progress' becomes 'in_progress'."""
    status = F.col("order_status")
    return F.when(status.isin(*STATUSES), status).otherwise(
        F.translate(F.lower(F.trim(status)), " -", "__")
    )


def has_status(status: str) -> Column:
    """Check whether the order has exactly the given status, using null-safe equality."""
    return F.col("order_status").eqNullSafe(status)


def completion_days() -> Column:
    """Return signed days from creation to completion; null unless the order is done and has both dates."""
    return F.when(
        has_status("done"), F.datediff("order_completion_date", "order_created_date")
    )


def normalize_category() -> Column:
    """Trim and lowercase the product type, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim("product_type")), F.lit(""))


def money_or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)
