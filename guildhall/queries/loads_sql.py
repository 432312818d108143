"""DuckDB reference SQL for the queries in `loads`."""

from __future__ import annotations

from guildhall.queries.landing_sql import landed_records_sql
from guildhall.queries.reports_sql import CRAFTSMAN_REPORT, craftsman_report_sql
from guildhall.queries.sites_sql import deduplicate_entity_sql
from guildhall.tables import CRAFTSMAN, CUSTOMER, ENTITIES, ORDER, PRODUCT, EntitySpec

LOAD_TIME = "TIMESTAMP '2024-01-01 00:00:00'"
NEXT_LOAD_TIME = "TIMESTAMP '2024-01-02 00:00:00'"
_LAST_LOAD_ID = "(SELECT coalesce(max(id), 0) FROM load_register)"


def _after_insert_sql(entity: EntitySpec) -> str:
    return f"""
    SELECT * FROM {entity.table.name}
    UNION ALL
    SELECT *, {LOAD_TIME} FROM {deduplicate_entity_sql(entity.primary_source.name, entity)}
    WHERE {entity.key} NOT IN (SELECT {entity.key} FROM {entity.table.name})
    """


LOADED_CRAFTSMEN = _after_insert_sql(CRAFTSMAN)
LOADED_CUSTOMERS = _after_insert_sql(CUSTOMER)
LOADED_PRODUCTS = _after_insert_sql(PRODUCT)
LOADED_ORDERS = _after_insert_sql(ORDER)

REGISTER_AFTER_TWO_LOADS = f"""
SELECT * FROM load_register
UNION ALL SELECT {_LAST_LOAD_ID} + 1, {LOAD_TIME}
UNION ALL SELECT {_LAST_LOAD_ID} + 2, {NEXT_LOAD_TIME}
"""

ORDERS_WITHOUT_ID = " UNION ALL ".join(f"""
    SELECT '{source.name}' AS source_table, {", ".join(ORDER.attributes)}, count(*) AS row_count
    FROM {source.name} WHERE order_id IS NULL GROUP BY ALL
    """ for source in ORDER.sources)

REPORT_AFTER_LOAD = craftsman_report_sql(
    *(f"({_after_insert_sql(entity)})" for entity in ENTITIES)
)

REPORT_FROM_FILES = craftsman_report_sql(
    *(
        deduplicate_entity_sql(landed_records_sql(entity.primary_source), entity)
        for entity in ENTITIES
    )
)


def _two_load_counts_sql(entity: EntitySpec) -> str:
    key = entity.key
    return f"""(
    WITH arrivals AS (
        SELECT {key}, min(step) AS first_step FROM (
            SELECT {key}, 0 AS step FROM {entity.table.name}
            UNION ALL SELECT {key}, 1 FROM {entity.primary_source.name}
            UNION ALL SELECT {key}, 2 FROM {landed_records_sql(entity.primary_source)}
        ) WHERE {key} IS NOT NULL GROUP BY ALL
    )
    SELECT {_LAST_LOAD_ID} + step AS load_id, '{entity.table.name}' AS table_name, load_dttm,
           (SELECT count(*) FROM arrivals WHERE first_step = step) AS rows_added,
           (SELECT count(*) FROM arrivals WHERE first_step <= step) AS rows_after
    FROM (VALUES (1, {LOAD_TIME}), (2, {NEXT_LOAD_TIME})) loads(step, load_dttm)
    )"""


ROWS_ADDED_BY_TWO_LOADS = " UNION ALL ".join(map(_two_load_counts_sql, ENTITIES))

_TABLE_GROWTH = " UNION ALL ".join(f"""
    SELECT '{entity.table.name}', (SELECT count(*) FROM {entity.table.name}), count(*)
    FROM ({_after_insert_sql(entity)})
    """ for entity in ENTITIES)

COUNTS_AFTER_ONE_LOAD = f"""
SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_after, rows_after AS distinct_keys
FROM (
    {_TABLE_GROWTH}
    UNION ALL SELECT 'load_register', count(*), count(*) + 1 FROM load_register
    UNION ALL SELECT 'craftsman_report', 0, count(*) FROM ({REPORT_AFTER_LOAD})
) counts(table_name, rows_before, rows_after)
"""

COUNTS_AFTER_TRUNCATE = f"""
SELECT table_name, erase_order, rows_before, 0::BIGINT AS rows_after, column_count
FROM (
    SELECT 'craftsman_report', 1, count(*), 18 FROM ({CRAFTSMAN_REPORT})
    UNION ALL SELECT 'f_orders', 2, count(*), 8 FROM f_orders
    UNION ALL SELECT 'd_craftsmen', 3, count(*), 6 FROM d_craftsmen
    UNION ALL SELECT 'd_customers', 4, count(*), 6 FROM d_customers
    UNION ALL SELECT 'd_products', 5, count(*), 6 FROM d_products
    UNION ALL SELECT 'load_register', 6, count(*), 2 FROM load_register
) counts(table_name, erase_order, rows_before, column_count)
"""

_INITIAL_LOAD_REPORT = craftsman_report_sql(
    *(deduplicate_entity_sql(entity.primary_source.name, entity) for entity in ENTITIES)
)
_INITIAL_LOAD_ROWS = " UNION ALL ".join(
    f"SELECT DISTINCT '{entity.table.name}', {entity.key}, {LOAD_TIME} FROM {entity.primary_source.name}"
    for entity in ENTITIES
)

TABLES_AFTER_RELOAD = f"""
SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
       min(load_dttm) FILTER (id IS NOT NULL) AS oldest_load_dttm
FROM unnest(
    ['craftsman_report', 'f_orders', 'd_craftsmen', 'd_customers', 'd_products', 'load_register']
) all_tables(table_name)
LEFT JOIN (
    {_INITIAL_LOAD_ROWS}
    UNION ALL SELECT 'load_register', 1, {LOAD_TIME}
    UNION ALL SELECT 'craftsman_report', craftsman_id, NULL FROM ({_INITIAL_LOAD_REPORT})
) stored(table_name, id, load_dttm) USING (table_name)
GROUP BY table_name
"""

_ROLLBACK_CTES = ", ".join(
    f"{entity.table.name} AS (FROM main.{entity.table.name} WHERE load_dttm < '2023-11-01')"
    for entity in ENTITIES
)
REPORT_AFTER_ROLLBACK = f"WITH {_ROLLBACK_CTES} FROM ({CRAFTSMAN_REPORT})"
