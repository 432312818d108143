"""DuckDB reference SQL for the queries in `upserts`."""

from __future__ import annotations

from guildhall.queries.loads_sql import LOAD_TIME
from guildhall.queries.reports_sql import PERIOD, craftsman_report_sql
from guildhall.queries.sites_sql import LATEST_LOG_ENTRIES, conformed_entity_sql
from guildhall.tables import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ENTITIES,
    ORDER,
    PRODUCT,
    EntitySpec,
)


def _changed_rows_sql(entity: EntitySpec, incoming: str | None = None) -> str:
    columns = ", ".join(entity.columns)
    return f"(SELECT {columns} FROM {incoming or conformed_entity_sql(entity)} EXCEPT SELECT {columns} FROM {entity.table.name})"


def upserted(entity: EntitySpec, incoming: str | None = None) -> str:
    """Return SQL for the entity's table after upserting `incoming` (default: the conformed rows from all sites)."""
    return f"""(
        WITH touched AS {_changed_rows_sql(entity, incoming)}
        SELECT * FROM {entity.table.name} ANTI JOIN touched USING ({entity.key})
        UNION ALL SELECT *, {LOAD_TIME} FROM touched
    )"""


UPSERTED_CRAFTSMEN = f"SELECT * FROM {upserted(CRAFTSMAN)}"
UPSERTED_CUSTOMERS = f"SELECT * FROM {upserted(CUSTOMER)}"
UPSERTED_PRODUCTS = f"SELECT * FROM {upserted(PRODUCT)}"
UPSERTED_ORDERS = f"SELECT * FROM {upserted(ORDER)}"

PRODUCT_VERSIONS = f"""
SELECT * RENAME (load_dttm AS valid_from), NULL::TIMESTAMP AS valid_to FROM {upserted(PRODUCT)}
UNION ALL
SELECT *, {LOAD_TIME} FROM d_products SEMI JOIN {_changed_rows_sql(PRODUCT)} USING (product_id)
"""

_UNAPPLIED_ORDERS = f"""(
    SELECT * FROM {LATEST_LOG_ENTRIES} WHERE order_id IN (
        SELECT order_id FROM src3_orders WHERE received_at > ALL (SELECT load_dttm FROM load_register)
    )
)"""
ORDERS_UPSERTED_SINCE_LOAD = f"SELECT * FROM {upserted(ORDER, _UNAPPLIED_ORDERS)}"

REPORT_AFTER_SYNC = craftsman_report_sql(*map(upserted, ENTITIES))

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN incoming.{name} IS DISTINCT FROM stored.{name} THEN '{name}' END"
    for name in ORDER.attributes
)
ORDER_CHANGES = f"""
SELECT incoming.order_id,
       CASE WHEN stored.order_id IS NULL THEN 'new'
            WHEN coalesce({_CHANGED_COLUMNS}) IS NULL THEN 'same' ELSE 'changed' END AS change_type,
       CASE WHEN stored.order_id IS NULL THEN '' ELSE concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM {conformed_entity_sql(ORDER)} incoming LEFT JOIN f_orders stored ON stored.order_id = incoming.order_id
"""

ATTRIBUTE_CHANGES = " UNION ALL ".join(f"""
    SELECT '{entity.name}' AS entity, {entity.key} AS entity_id, '{name}' AS column_name,
           stored.{name}::VARCHAR AS old_value, incoming.{name}::VARCHAR AS new_value
    FROM {conformed_entity_sql(entity)} incoming JOIN {entity.table.name} stored USING ({entity.key})
    WHERE incoming.{name} IS DISTINCT FROM stored.{name}
    """ for entity in DIMENSIONS for name in entity.attributes)

_AFFECTED_BY_DIMENSION_CHANGES = " UNION ALL ".join(f"""
    SELECT craftsman_id, order_created_date, '{entity.name}' FROM orders_after
    WHERE {entity.key} IN (SELECT {entity.key} FROM {_changed_rows_sql(entity)})
    """ for entity in DIMENSIONS)
STALE_REPORT_ROWS = f"""
WITH orders_after AS {upserted(ORDER)}, touched_orders AS {_changed_rows_sql(ORDER)}
SELECT craftsman_id, {PERIOD} AS report_period,
       bool_or(cause = 'order') AS by_order, bool_or(cause = 'product') AS by_product,
       bool_or(cause = 'customer') AS by_customer, bool_or(cause = 'craftsman') AS by_craftsman
FROM (
    SELECT craftsman_id, order_created_date, 'order' AS cause FROM touched_orders
    UNION ALL
    SELECT craftsman_id, order_created_date, 'order' FROM f_orders
    WHERE order_id IN (SELECT order_id FROM touched_orders)
    UNION ALL {_AFFECTED_BY_DIMENSION_CHANGES}
)
WHERE craftsman_id IS NOT NULL AND order_created_date IS NOT NULL GROUP BY ALL
"""


def _key_metrics_sql(orders: str, craftsmen: str, products: str) -> str:
    return f"""(
        SELECT craftsman_id, {PERIOD} AS report_period, count(*) AS orders,
               count(*) FILTER (order_status = 'done') AS done, sum(product_price)::DECIMAL(22, 2) AS sales
        FROM {orders} JOIN {craftsmen} USING (craftsman_id) LEFT JOIN {products} USING (product_id)
        WHERE order_created_date IS NOT NULL GROUP BY ALL
    )"""


RESTATED_METRICS = f"""
SELECT craftsman_id, report_period,
       CASE WHEN o.orders IS NULL THEN 'added' WHEN n.orders IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.orders AS old_orders, n.orders AS new_orders, o.done AS old_done, n.done AS new_done,
       o.sales AS old_sales, n.sales AS new_sales
FROM {_key_metrics_sql("f_orders", "d_craftsmen", "d_products")} o
FULL JOIN {_key_metrics_sql(upserted(ORDER), upserted(CRAFTSMAN), upserted(PRODUCT))} n USING (craftsman_id, report_period)
WHERE o.orders IS DISTINCT FROM n.orders OR o.done IS DISTINCT FROM n.done OR o.sales IS DISTINCT FROM n.sales
"""
