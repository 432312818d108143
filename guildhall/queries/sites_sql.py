"""DuckDB reference SQL for the queries in `sites`."""

from __future__ import annotations

from collections.abc import Sequence

from guildhall.tables import (
    CRAFTSMAN,
    CUSTOMER,
    ORDER,
    PRODUCT,
    SITE1_WIDE,
    SITE3_ORDER_LOG,
    EntitySpec,
    Table,
)


def deduplicate_by_key_sql(
    relation: str, key: str, sort_columns: Sequence[str], columns: Sequence[str]
) -> str:
    """Return SQL that keeps the first row per non-null key, ordered by `sort_columns` descending."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns)
    return f"""(
        SELECT {", ".join(columns)} FROM {relation} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1
    )"""


def deduplicate_entity_sql(relation: str, entity: EntitySpec) -> str:
    return deduplicate_by_key_sql(
        relation, entity.key, entity.attributes, entity.columns
    )


def _site_rows_sql(source: Table, entity: EntitySpec) -> str:
    status_expr = "replace(replace(lower(trim(order_status, ' ')), ' ', '_'), '-', '_') AS order_status"
    columns = ", ".join(
        status_expr if column == "order_status" else column for column in entity.columns
    )
    changed_at_expr = (
        "changed_at"
        if "changed_at" in source.types
        else "NULL::TIMESTAMP AS changed_at"
    )
    return (
        f"SELECT {columns}, {source.site} AS site, {changed_at_expr} FROM {source.name}"
    )


def site_versions_sql(source: Table, entity: EntitySpec) -> str:
    """Return SQL that deduplicates a single source to one record per key."""
    sort_columns = ["changed_at", *entity.attributes]
    return deduplicate_by_key_sql(
        f"({_site_rows_sql(source, entity)})", entity.key, sort_columns, entity.columns
    )


def conformed_entity_sql(entity: EntitySpec) -> str:
    union_sql = " UNION ALL ".join(
        _site_rows_sql(source, entity) for source in entity.sources
    )
    site_count_expr = f"(count(DISTINCT site) OVER (PARTITION BY {entity.key}))::INTEGER AS site_count"
    sort_columns = ["site", "changed_at", *entity.attributes]
    return deduplicate_by_key_sql(
        f"({union_sql})",
        entity.key,
        sort_columns,
        [*entity.columns, "site", site_count_expr],
    )


CONFORMED_CRAFTSMEN = f"SELECT * FROM {conformed_entity_sql(CRAFTSMAN)}"
CONFORMED_CUSTOMERS = f"SELECT * FROM {conformed_entity_sql(CUSTOMER)}"
CONFORMED_PRODUCTS = f"SELECT * FROM {conformed_entity_sql(PRODUCT)}"
CONFORMED_ORDERS = f"SELECT * FROM {conformed_entity_sql(ORDER)}"

LATEST_LOG_ENTRIES = deduplicate_by_key_sql(
    "src3_orders",
    "order_id",
    ["changed_at", *ORDER.attributes],
    [*ORDER.columns, "changed_at"],
)

REJOINED_WIDE_SOURCE = f"""
SELECT {", ".join(SITE1_WIDE.columns)}
FROM {deduplicate_entity_sql("src1_wide", ORDER)}
LEFT JOIN {deduplicate_entity_sql("src1_wide", PRODUCT)} USING (product_id)
LEFT JOIN {deduplicate_entity_sql("src1_wide", CRAFTSMAN)} USING (craftsman_id)
LEFT JOIN {deduplicate_entity_sql("src1_wide", CUSTOMER)} USING (customer_id)
"""

_STATUS_PERIODS_TEMPLATE = """
WITH states AS (
    SELECT order_id, changed_at, max(order_status) AS order_status
    FROM {log} WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT * FROM states
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY changed_at)
)
SELECT order_id, (row_number() OVER history)::INTEGER AS period_no, order_status,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY order_id ORDER BY changed_at)
"""
STATUS_PERIODS = _STATUS_PERIODS_TEMPLATE.format(log="src3_orders")

STATUS_TRANSITIONS = f"""
SELECT strftime(valid_to, '%Y-%m') AS report_period, order_status AS from_status, to_status,
       from_status || '>' || to_status IN (
           'created>in_progress', 'in_progress>delivery', 'delivery>done',
           'created>not_done', 'in_progress>not_done', 'delivery>not_done'
       ) AS is_regular,
       count(*) AS move_count,
       median(((epoch_us(valid_to) - epoch_us(valid_from)) // 3600000000)::DOUBLE) AS median_hours
FROM (
    SELECT *, lead(order_status) OVER (PARTITION BY order_id ORDER BY period_no) AS to_status
    FROM ({_STATUS_PERIODS_TEMPLATE.format(log=f"({_site_rows_sql(SITE3_ORDER_LOG, ORDER)})")})
) WHERE to_status IS NOT NULL GROUP BY ALL
"""

ORDER_MILESTONES = f"""
SELECT *, ((epoch_us(in_progress_at) - epoch_us(created_at)) // 1000000) / 3600 AS waiting_hours,
       ((epoch_us(delivery_at) - epoch_us(in_progress_at)) // 1000000) / 3600 AS making_hours,
       ((epoch_us(done_at) - epoch_us(delivery_at)) // 1000000) / 3600 AS shipping_hours
FROM (
    SELECT order_id,
           min(changed_at) FILTER (order_status = 'created') AS created_at,
           min(changed_at) FILTER (order_status = 'in_progress') AS in_progress_at,
           min(changed_at) FILTER (order_status = 'delivery') AS delivery_at,
           min(changed_at) FILTER (order_status = 'done') AS done_at,
           min(changed_at) FILTER (order_status = 'not_done') AS not_done_at
    FROM ({_site_rows_sql(SITE3_ORDER_LOG, ORDER)})
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL GROUP BY order_id
)
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(customer_email, ' ')), '') AS email,
           nullif(trim(customer_name, ' '), '') AS name, customer_birthday AS birthday
    FROM (FROM src1_wide UNION ALL BY NAME FROM src2_orders UNION ALL BY NAME FROM src3_customers)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (name, birthday)
), reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, links.other FROM reachable JOIN links ON reachable.other = links.one
)
SELECT customer_id, min(other) AS buyer_id, count(DISTINCT other) AS account_count
FROM reachable GROUP BY ALL
"""
