"""Reference DuckDB SQL for the queries in `audits`."""

from __future__ import annotations

from itertools import combinations

from guildhall.queries.reports_sql import (
    CRAFTSMAN_REPORT,
    COMPLETION_DAYS,
    LEGACY_REPORT,
    PERIOD,
)
from guildhall.queries.sites_sql import site_versions_sql
from guildhall.tables import CRAFTSMAN_REPORT as REPORT_TABLE
from guildhall.tables import DIMENSIONS, ENTITIES, SOURCES, EntitySpec, Table


def _column_profile_sql(table: Table, column: str) -> str:
    is_string = table.types[column] == "string"
    blank_count_sql = (
        f"count(*) FILTER (trim({column}, ' ') = '')" if is_string else "NULL"
    )
    max_length_sql = f"max(length({column}))" if is_string else "NULL"
    return f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           ({blank_count_sql})::BIGINT AS blank_count, ({max_length_sql})::INTEGER AS max_length
    FROM {table.name}
    """


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(table, column) for table in SOURCES for column in table.columns
)


def _key_conflicts_sql(entity: EntitySpec) -> str:
    diff_cases_sql = ", ".join(
        f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
        for column in entity.attributes
    )
    return f"""
    SELECT '{entity.name}' AS entity, {entity.key} AS entity_id, count(*) AS row_count,
           count(DISTINCT ({", ".join(entity.attributes)})) AS version_count,
           concat_ws(',', {diff_cases_sql}) AS differing_columns
    FROM {entity.primary_source.name} WHERE {entity.key} IS NOT NULL
    GROUP BY {entity.key} HAVING version_count > 1
    """


KEY_CONFLICTS = " UNION ALL ".join(map(_key_conflicts_sql, ENTITIES))

SITE_MISMATCHES = " UNION ALL ".join(
    f"""
    SELECT '{entity.name}' AS entity, {low_priority.site} AS losing_site, {high_priority.site} AS winning_site, '{column}' AS column_name,
           count(*) AS shared_ids, count(*) FILTER (l.{column} IS DISTINCT FROM w.{column}) AS differing_ids,
           count(l.{column}) FILTER (w.{column} IS NULL) AS blanked_ids
    FROM {site_versions_sql(low_priority, entity)} l JOIN {site_versions_sql(high_priority, entity)} w USING ({entity.key})
    HAVING count(*) > 0
    """
    for entity in ENTITIES
    for low_priority, high_priority in combinations(entity.sources, 2)
    for column in entity.attributes
)


def _site_ids_sql(entity: EntitySpec) -> str:
    return " UNION ".join(
        f"SELECT {entity.key} AS id, '{source.site}' AS site FROM {source.name} WHERE {entity.key} IS NOT NULL"
        for source in entity.sources
    )


SITE_OVERLAP = " UNION ALL ".join(f"""
    SELECT '{entity.name}' AS entity, sites, count(*) AS id_count, count({entity.key}) AS stored_count
    FROM (SELECT id, string_agg(site, ',' ORDER BY site) AS sites FROM ({_site_ids_sql(entity)}) GROUP BY id)
    LEFT JOIN {entity.table.name} ON id = {entity.key} GROUP BY sites
    """ for entity in ENTITIES)

KEYS_MISSING_FROM_SOURCES = " UNION ALL ".join(f"""
    SELECT '{entity.name}' AS entity, {entity.key} AS entity_id, load_dttm FROM {entity.table.name}
    WHERE {entity.key} NOT IN (SELECT id FROM ({_site_ids_sql(entity)}))
    """ for entity in ENTITIES)

LOAD_HISTORY = """
SELECT *, craftsman_rows + customer_rows + product_rows + order_rows = 0 AS is_empty FROM (
    SELECT id, load_dttm,
           (SELECT count(*) FROM d_craftsmen WHERE load_dttm = r.load_dttm) AS craftsman_rows,
           (SELECT count(*) FROM d_customers WHERE load_dttm = r.load_dttm) AS customer_rows,
           (SELECT count(*) FROM d_products WHERE load_dttm = r.load_dttm) AS product_rows,
           (SELECT count(*) FROM f_orders WHERE load_dttm = r.load_dttm) AS order_rows
    FROM load_register r
)
"""

LATE_ORDERS = f"""
SELECT load_dttm, {PERIOD} AS report_period, count(*) AS order_count,
       count(DISTINCT craftsman_id) AS craftsman_count,
       max(load_dttm::DATE - order_created_date)::INTEGER AS max_lag_days
FROM f_orders WHERE {PERIOD} < strftime(load_dttm, '%Y-%m') GROUP BY ALL
"""

ORPHANS = " UNION ALL ".join(f"""
    SELECT '{entity.name}' AS entity, {entity.key} AS entity_id, count(*) AS order_count,
           min(order_created_date) AS first_order_date,
           EXISTS (FROM {entity.primary_source.name} s WHERE s.{entity.key} = o.{entity.key}) AS in_source
    FROM f_orders o ANTI JOIN {entity.table.name} USING ({entity.key})
    WHERE {entity.key} IS NOT NULL GROUP BY {entity.key}
    """ for entity in DIMENSIONS)

_STATUSES = "'created', 'in_progress', 'delivery', 'done', 'not_done'"
RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT order_id, '{rule_name}' AS rule_name FROM f_orders WHERE {predicate}"
    for rule_name, predicate in {
        "no_created_date": "order_created_date IS NULL",
        "null_reference": "product_id IS NULL OR craftsman_id IS NULL OR customer_id IS NULL",
        "unknown_status": f"coalesce(order_status, '') NOT IN ({_STATUSES})",
        "done_without_completion": "order_status = 'done' AND order_completion_date IS NULL",
        "completion_without_done": "order_status IS DISTINCT FROM 'done' AND order_completion_date IS NOT NULL",
        "completed_before_created": "order_completion_date < order_created_date",
    }.items()
)

MISATTRIBUTED_SALES = """
SELECT product_id, craftsman_id,
       (SELECT min(craftsman_id) FROM src2_products WHERE product_id = o.product_id) AS maker_id,
       count(*) AS count_order, sum(product_price)::DECIMAL(22, 2) AS sales, min(order_created_date) AS first_order_date
FROM f_orders o LEFT JOIN d_products USING (product_id)
WHERE product_id IN (SELECT product_id FROM src2_products WHERE craftsman_id IS NOT NULL)
  AND NOT EXISTS (FROM src2_products WHERE product_id = o.product_id AND craftsman_id = o.craftsman_id)
GROUP BY product_id, craftsman_id
"""

STALLED_ORDERS = f"""
WITH lines AS (SELECT *, {COMPLETION_DAYS} AS days FROM f_orders LEFT JOIN d_products USING (product_id)),
limits AS (
    SELECT product_type AS category, list(days ORDER BY days)[(99 * count(*) + 99) // 100]::INTEGER AS usual_days
    FROM lines WHERE days >= 0 GROUP BY ALL
)
SELECT order_id, craftsman_id, order_status, product_type,
       (DATE '2024-01-01' - order_created_date)::INTEGER AS age_days, usual_days
FROM lines JOIN limits ON category IS NOT DISTINCT FROM product_type
WHERE NOT regexp_full_match(lower(coalesce(order_status, '')), ' *(not[-_ ])?done *') AND age_days > usual_days
"""

REPORT_RECONCILIATION = f"""
SELECT coalesce({PERIOD}, 'none') AS report_period, count(*) AS fact_orders,
       count(*) FILTER (reported) AS reported_orders,
       count(*) FILTER (reported AND product_price IS NULL) AS unpriced_orders,
       count(DISTINCT craftsman_id) FILTER (reported) AS report_rows,
       coalesce(sum(product_price) FILTER (reported), 0)::DECIMAL(22, 2) AS reported_sales,
       coalesce(sum(product_price) FILTER (NOT reported), 0)::DECIMAL(22, 2) AS unreported_sales
FROM (
    SELECT o.*, product_price, order_created_date IS NOT NULL AND c.craftsman_id IS NOT NULL AS reported
    FROM f_orders o LEFT JOIN d_products USING (product_id) LEFT JOIN d_craftsmen c ON c.craftsman_id = o.craftsman_id
) GROUP BY ALL
"""

LEGACY_DIFFERENCES = f"""
SELECT coalesce(report_period, 'none') AS report_period,
       count(DISTINCT craftsman_id) FILTER (report_period IS NOT NULL) AS report_rows, count(*) AS legacy_rows,
       count(DISTINCT craftsman_id) FILTER (
           legacy.count_order_created <> current.count_order_created
           OR legacy.count_order_in_progress <> current.count_order_in_progress
           OR legacy.count_order_delivery <> current.count_order_delivery
           OR legacy.count_order_done <> current.count_order_done
           OR legacy.count_order_not_done <> current.count_order_not_done
       ) AS other_status_counts,
       count(DISTINCT craftsman_id) FILTER (
           legacy.median_time_order_completed <> current.median_time_order_completed
       ) AS other_completion_times,
       count(DISTINCT craftsman_id) FILTER (
           legacy.top_product_category IS DISTINCT FROM current.top_product_category
       ) AS tied_top_categories
FROM ({LEGACY_REPORT}) legacy LEFT JOIN ({CRAFTSMAN_REPORT}) current USING (craftsman_id, report_period)
GROUP BY 1
"""


def report_drift_sql(stored_report_sql: str) -> str:
    """Build SQL that compares a stored report with one rebuilt from the current tables."""
    diff_cases_sql = ", ".join(
        (
            f"CASE WHEN coalesce(abs(s.{column} - r.{column}) > 1e-13 * abs(r.{column}), s.{column} IS DISTINCT FROM r.{column})"
            f" THEN '{column}' END"
            if data_type == "double"
            else f"CASE WHEN s.{column} IS DISTINCT FROM r.{column} THEN '{column}' END"
        )
        for column, data_type in REPORT_TABLE.types.items()
        if column not in REPORT_TABLE.key
    )
    return f"""
    SELECT craftsman_id, report_period,
           CASE WHEN s.count_order IS NULL THEN 'missing'
                WHEN r.count_order IS NULL THEN 'surplus' ELSE 'outdated' END AS drift,
           CASE WHEN drift = 'outdated' THEN concat_ws(',', {diff_cases_sql}) END AS outdated_columns
    FROM ({stored_report_sql}) s FULL JOIN ({CRAFTSMAN_REPORT}) r USING (craftsman_id, report_period)
    WHERE outdated_columns IS DISTINCT FROM ''
    """


CURRENT_REPORT_DRIFT = report_drift_sql(CRAFTSMAN_REPORT)
