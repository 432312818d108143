"""Reference DuckDB SQL for the queries in `landing`."""

from __future__ import annotations

from collections.abc import Sequence

from guildhall.tables import (
    SITE2_ORDERS,
    SITE2_PRODUCTS,
    SITE3_CUSTOMERS,
    SOURCES,
    Table,
)

# Parse the delivery into one row per field and validate each record after the header.
_VALIDATION_CTES = r"""
source_tables AS (SELECT DISTINCT table_name FROM declared),
files AS (
    SELECT * FROM (
        SELECT file_name, min(record_no) AS header_no, count(*) - 1 AS record_count
        FROM landing_records GROUP BY ALL
    ) LEFT JOIN source_tables
      ON starts_with(file_name, 'complete_' || table_name || '_2') AND ends_with(file_name, '.csv')
), cells AS (
    SELECT file_name, record_no, place,
           CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END AS text
    FROM (
        SELECT file_name, record_no, unnest(raw) AS cell, generate_subscripts(raw, 1) AS place
        FROM (
            SELECT *, regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
            FROM landing_records
        )
    )
), headers AS (
    SELECT file_name, files.table_name, header_no, place, text AS column_name, declared_place, kind
    FROM files JOIN cells USING (file_name)
    LEFT JOIN declared ON declared.table_name = files.table_name AND declared.column_name = text
    WHERE record_no = header_no AND files.table_name IS NOT NULL
), filled AS (
    SELECT file_name, record_no, place, column_name, text, kind, CASE kind
        WHEN 'string' THEN true
        WHEN 'bigint' THEN regexp_full_match(text, '\d+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'decimal(12,2)' THEN regexp_full_match(text, '\d{1,10}(\.\d{1,2})?')
        WHEN 'date' THEN length(text) = 10 AND try_cast(text AS DATE)::VARCHAR IS NOT DISTINCT FROM text
        WHEN 'timestamp_ntz'
            THEN length(text) = 19 AND try_cast(text AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM text
    END AS is_valid
    FROM cells JOIN headers USING (file_name, place) WHERE record_no > header_no AND text <> ''
), faults AS (
    SELECT file_name, record_no,
           arg_min(column_name, place) FILTER (kind IS NULL) AS unknown_column,
           arg_min(column_name, place) FILTER (NOT is_valid) AS invalid_column
    FROM filled GROUP BY ALL
), verdicts AS (
    SELECT r.file_name, r.record_no, table_name,
           CASE WHEN faults.file_name IS NULL THEN 'no_value'
                WHEN unknown_column IS NOT NULL THEN 'unknown_column'
                WHEN invalid_column IS NOT NULL THEN 'invalid_value' END AS reason,
           coalesce(unknown_column, invalid_column) AS column_name, record_text
    FROM landing_records r JOIN files USING (file_name)
    LEFT JOIN faults ON faults.file_name = r.file_name AND faults.record_no = r.record_no
    WHERE table_name IS NOT NULL AND r.record_no > header_no
)
"""


def _delivery_ctes_sql(tables: Sequence[Table]) -> str:
    schema_values_sql = ", ".join(
        f"('{table.name}', {position}, '{column}', '{data_type}')"
        for table in tables
        for position, (column, data_type) in enumerate(table.types.items())
    )
    return f"WITH declared(table_name, declared_place, column_name, kind) AS (VALUES {schema_values_sql}), {_VALIDATION_CTES}"


_DELIVERY_CTES = _delivery_ctes_sql(SOURCES)


def landing_counts_sql(tables: Sequence[Table]) -> str:
    """Build SQL that counts each table's files and its records read, loaded and rejected."""
    return f"""{_delivery_ctes_sql(tables)}
    SELECT table_name,
           (SELECT count(*) FROM files WHERE table_name = t.table_name) AS file_count,
           (SELECT count(*) FROM verdicts WHERE table_name = t.table_name) AS records_read,
           (SELECT count(*) FROM verdicts WHERE table_name = t.table_name AND reason IS NULL) AS rows_loaded,
           (SELECT count(reason) FROM verdicts WHERE table_name = t.table_name) AS rows_rejected
    FROM source_tables t
    """


def landed_records_sql(table: Table) -> str:
    """Build SQL that selects a source table's valid records, cast to its schema, with their source file name."""
    typed_columns_sql = ", ".join(
        f"(max(text) FILTER (filled.column_name = '{column}'))::{data_type.removesuffix('_ntz')} AS {column}"
        for column, data_type in table.types.items()
    )
    return f"""({_DELIVERY_CTES}
        SELECT {typed_columns_sql}, file_name FROM filled JOIN verdicts USING (file_name, record_no)
        WHERE reason IS NULL AND table_name = '{table.name}' GROUP BY file_name, record_no
    )"""


LANDED_ORDERS = f"SELECT * FROM {landed_records_sql(SITE2_ORDERS)}"
LANDED_PRODUCTS = f"SELECT * FROM {landed_records_sql(SITE2_PRODUCTS)}"
LANDED_CUSTOMERS_WITH_DEFAULTS = f"""
SELECT * REPLACE (
    coalesce(customer_name, 'unknown') AS customer_name,
    coalesce(customer_address, 'unknown') AS customer_address
) FROM {landed_records_sql(SITE3_CUSTOMERS)}
"""

REJECTED_RECORDS = f"{_DELIVERY_CTES} SELECT * FROM verdicts WHERE reason IS NOT NULL"

LANDING_COUNTS = landing_counts_sql(SOURCES)

FILES_PER_TABLE = f"""{_DELIVERY_CTES}
SELECT coalesce('source' || table_name[4], 'none') AS schema_name, coalesce(table_name, 'none') AS table_name,
       coalesce(file_name, '') AS file_name, coalesce(record_count, 0) AS record_count
FROM source_tables FULL JOIN files USING (table_name)
"""

HEADER_DIFFERENCES = f"""{_DELIVERY_CTES}
SELECT file_name, table_name,
       coalesce((
           SELECT string_agg(d.column_name, ',' ORDER BY d.declared_place) FROM declared d
           WHERE d.table_name = h.table_name
             AND d.column_name NOT IN (SELECT column_name FROM headers WHERE file_name = h.file_name)
       ), '') AS missing_columns,
       coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (kind IS NULL), '') AS unknown_columns,
       list(column_name ORDER BY place) FILTER (kind IS NOT NULL)
           IS DISTINCT FROM list(column_name ORDER BY declared_place) FILTER (kind IS NOT NULL) AS reordered
FROM headers h GROUP BY file_name, table_name
"""
