"""Helpers for months, reporting periods and timezone-naive timestamps."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_PERIOD = "none"

# Period label format for each granularity, e.g. 2023-11, 2023-Q4 and 2023.
PERIOD_FORMATS = {"month": "yyyy-MM", "quarter": "yyyy-'Q'Q", "year": "yyyy"}


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of the month, which is a cheaper grouping key than the formatted month."""
    return F.trunc(date_col, "month")


def format_period(date_col: Column | str, granularity: str = "month") -> Column:
    """Format a date as a month, quarter or year label."""
    return F.date_format(date_col, PERIOD_FORMATS[granularity])


def format_period_or_none(date_col: Column | str) -> Column:
    return F.coalesce(format_period(date_col), F.lit(NO_PERIOD))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal that is independent of the session and system time zones."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed difference in whole seconds between two `timestamp_ntz` columns."""
    return (F.col(end_col) - F.col(start_col)).cast("bigint")


def periods_between(first_month: str, last_month: str) -> list[str]:
    """List the months from `first_month` to `last_month` inclusive, all in yyyy-MM format."""
    months = range(
        _period_to_month_index(first_month), _period_to_month_index(last_month) + 1
    )
    if not months:
        raise ValueError(
            f"The month range {first_month} to {last_month} ends before it starts."
        )
    return [_month_index_to_period(month) for month in months]


def in_periods(column: str, periods: Collection[str]) -> Column:
    """Check whether a date or timestamp falls in one of the given months, where 'none' matches null. Never null.

    Consecutive months are merged into one range predicate that can be checked against Parquet statistics.
    """
    months = sorted(
        {_period_to_month_index(period) for period in periods if period != NO_PERIOD}
    )
    predicates = [f"{column} IS NULL"] if NO_PERIOD in periods else []
    for _, group in groupby(enumerate(months), lambda pair: pair[1] - pair[0]):
        consecutive_months = [month for _, month in group]
        start = _month_index_to_period(consecutive_months[0])
        end = _month_index_to_period(consecutive_months[-1] + 1)
        predicates.append(
            f"{column} IS NOT NULL AND {column} >= '{start}-01' AND {column} < '{end}-01'"
        )
    return F.expr(" OR ".join(predicates) or "false")


def _period_to_month_index(period: str) -> int:
    match = re.fullmatch(r"([+-]?\d{4,})-(0[1-9]|1[0-2])", period)
    if not match:
        raise ValueError(f"{period!r} is not a month in the form yyyy-MM.")
    return int(match[1]) * 12 + int(match[2]) - 1


def _month_index_to_period(month_index: int) -> str:
    year, month = divmod(month_index, 12)
    return f"{'-' if year < 0 else ''}{abs(year):04d}-{month + 1:02d}"
