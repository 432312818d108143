"""DuckDB reference SQL for the queries in `streams`."""

from __future__ import annotations

from guildhall.queries.reports_sql import craftsman_report_sql
from guildhall.queries.sites_sql import LATEST_LOG_ENTRIES
from guildhall.queries.upserts_sql import upserted
from guildhall.tables import ORDER

LATEST_ORDER_STATES = f"SELECT * FROM {LATEST_LOG_ENTRIES}"

REPORT_AFTER_ORDER_LOG = craftsman_report_sql(
    orders=upserted(ORDER, LATEST_LOG_ENTRIES)
)

DAILY_STATUS_COUNTS = """
SELECT changed_at::DATE AS change_date, order_status, count(*) AS change_count,
       count(*) FILTER (first_received > changed_at + INTERVAL 24 HOUR) AS late_count
FROM (
    SELECT order_id, order_status, changed_at, min(received_at) AS first_received FROM src3_orders
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL GROUP BY ALL
) GROUP BY ALL
"""
