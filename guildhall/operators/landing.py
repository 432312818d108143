"""Parse a delivery's raw records into typed rows: match files to tables, read headers and validate fields.

These operators take records as read by `sources.delivery`. Parsing a record requires only its file's
header, so the records of one file can be spread across any number of partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions import csv
from guildhall.sources.literals import create_literal_df
from guildhall.tables import REJECTED_RECORDS, SOURCES, Table

NO_TABLE = "none"


def file_pattern(table: Table) -> str:
    """Return the glob pattern for a source table's input files."""
    return f"complete_{table.name}_2*.csv"


def build_file_pattern(tables: Sequence[Table]) -> str:
    """Return a glob pattern matching the input files of any of `tables`."""
    return "{" + ",".join(map(file_pattern, tables)) + "}"


def _file_match_sql(table: Table) -> str:
    prefix, suffix = file_pattern(table).split("*")
    return f"startswith(file_name, '{prefix}') AND endswith(file_name, '{suffix}')"


def _lookup_by_table(values: Mapping[Table, object]) -> Column:
    """Return the value for the table that the row's file name matches, or null if there is no match."""
    return F.coalesce(
        *(
            F.when(F.expr(_file_match_sql(table)), F.lit(value))
            for table, value in values.items()
        )
    )


def _target_table_name(tables: Sequence[Table]) -> Column:
    return F.coalesce(
        _lookup_by_table({table: table.name for table in tables}), F.lit(NO_TABLE)
    )


def filter_records_for_tables(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the records whose file name matches one of `tables`."""
    return records.filter(" OR ".join(map(_file_match_sql, tables)))


def summarize_delivered_files(
    records: DataFrame, tables: Sequence[Table] = SOURCES
) -> DataFrame:
    """Return one row per file with its target table (or 'none') and its record count, excluding the header."""
    files = records.groupBy("file_name").agg((F.count("*") - 1).alias("record_count"))
    return files.withColumn("table_name", _target_table_name(tables))


def resolve_files(records: DataFrame, tables: Sequence[Table] = SOURCES) -> DataFrame:
    """Return the sorted table-to-file mapping, including tables without files and unmatched files."""
    catalog = create_literal_df(
        records.sparkSession,
        {"schema_name": "string", "table_name": "string"},
        [(f"source{table.site}", table.name) for table in tables],
    )
    return (
        catalog.join(summarize_delivered_files(records, tables), "table_name", "full")
        .fillna({"schema_name": NO_TABLE, "file_name": "", "record_count": 0})
        .select("schema_name", "table_name", "file_name", "record_count")
        .orderBy("schema_name", "table_name", "file_name")
    )


def extract_file_headers(
    records: DataFrame, tables: Sequence[Table] = SOURCES
) -> DataFrame:
    """Return one row per input file of `tables` with `header_no` and the `header` and `expected` column names.

    A first pass reads only file names and record numbers to find the highest header record number. The scan
    of the record text then skips all later records.
    """
    records = filter_records_for_tables(records, tables)
    first_records = records.groupBy("file_name").agg(
        F.min("record_no").alias("record_no")
    )
    max_header_no = first_records.agg(F.max("record_no")).first()[0]
    return (
        records.filter(F.col("record_no") <= F.lit(max_header_no))
        .groupBy("file_name")
        .agg(
            F.min("record_no").alias("header_no"),
            F.min_by("record_text", "record_no").alias("text"),
        )
        .select(
            "file_name",
            _target_table_name(tables).alias("table_name"),
            "header_no",
            csv.split_fields(F.col("text")).alias("header"),
            _lookup_by_table({table: table.columns for table in tables}).alias(
                "expected"
            ),
        )
    )


def check_headers(headers: DataFrame) -> DataFrame:
    """Report schema drift for each header from `extract_file_headers`: missing, unknown and reordered columns."""
    return headers.select(
        "file_name",
        "table_name",
        F.array_join(F.array_except("expected", "header"), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.array_except("header", "expected"), ",").alias(
            "unknown_columns"
        ),
        (
            F.array_intersect("header", "expected")
            != F.array_intersect("expected", "header")
        ).alias("reordered"),
    )


def value_columns(table: Table) -> list[str]:
    """Return the aliases that `check_records` gives a table's columns to avoid collisions with its own columns."""
    return [f"value{index}" for index in range(len(table.columns))]


def check_records(records: DataFrame, headers: DataFrame, table: Table) -> DataFrame:
    """Parse and validate the records in a table's input files.

    Returns one row per non-header record, with the typed `value_columns` and the columns of `REJECTED_RECORDS`.
    `reason` is null for a valid record, and otherwise the first that applies of 'broken_quotes', 'unknown_column',
    'invalid_value' and 'no_value'. For 'unknown_column' and 'invalid_value', `column_name` identifies the
    leftmost offending field.
    """
    split_records = _with_fields(
        filter_records_for_tables(records, [table]), headers, table.columns
    )
    error_column = F.get("header", F.coalesce("first_unknown", "first_invalid"))
    return _with_validation_errors(
        split_records, dict(zip(value_columns(table), table.types.values()))
    ).select(
        *value_columns(table),
        "file_name",
        "record_no",
        F.lit(table.name).alias("table_name"),
        "reason",
        F.when(F.col("reason") != "broken_quotes", error_column).alias("column_name"),
        F.when(F.isnotnull("reason"), F.col("record_text")).alias("record_text"),
    )


def validate_records(
    records: DataFrame, headers: DataFrame, table: Table, defaults: Mapping[str, object]
) -> DataFrame:
    """Run `check_records`, restore the table's column names and fill empty or missing fields from `defaults`."""
    validated = check_records(records, headers, table).toDF(
        *table.columns, *REJECTED_RECORDS.columns
    )
    typed_defaults = {
        column: F.lit(defaults[column]).cast(dtype)
        for column, dtype in table.types.items()
        if column in defaults
    }
    return validated.withColumns(
        {column: F.coalesce(column, value) for column, value in typed_defaults.items()}
    )


def _with_fields(
    records: DataFrame, headers: DataFrame, columns: list[str]
) -> DataFrame:
    """Split each record into fields (`cells`) and add the field index of each of `columns` (`places`).

    A column missing from the file has index -1. `first_unknown` is the index of the first non-empty field
    in an unknown column.
    """
    layouts = headers.withColumn("expected", F.lit(columns)).selectExpr(
        "file_name",
        "header_no",
        "header",
        "transform(expected, name -> int(array_position(header, name)) - 1) AS places",
        "filter(sequence(0, size(header) - 1), place -> NOT array_contains(expected, header[place])) AS unknown",
    )
    return (
        records.join(layouts, "file_name")
        .filter("record_no > header_no")
        .withColumn("cells", csv.split_fields(F.col("record_text")))
        .withColumn(
            "first_unknown",
            F.expr("get(filter(unknown, place -> get(cells, place) <> ''), 0)"),
        )
    )


def _with_validation_errors(
    df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Add the typed columns, the index of the first invalid field (`first_invalid`) and the rejection `reason`."""
    index_sql = {
        column: f"get(places, {index})" for index, column in enumerate(column_types)
    }
    field_sql = {column: f"get(cells, {index_sql[column]})" for column in column_types}
    invalid_indices = (
        F.expr(
            f"CASE WHEN {column} IS NULL AND {field_sql[column]} <> '' THEN {index_sql[column]} END"
        )
        for column, dtype in column_types.items()
        if dtype != "string"
    )
    reason = (
        F.when(~csv.has_valid_quoting(F.col("record_text")), "broken_quotes")
        .when(F.isnotnull("first_unknown"), "unknown_column")
        .when(F.isnotnull("first_invalid"), "invalid_value")
        .when(
            F.expr(" AND ".join(f"{column} IS NULL" for column in column_types)),
            "no_value",
        )
    )
    null_int = F.lit(None).cast("int")
    return (
        df.withColumns(
            {
                column: csv.parse_field(field_sql[column], dtype)
                for column, dtype in column_types.items()
            }
        )
        .withColumn("first_invalid", F.least(null_int, null_int, *invalid_indices))
        .withColumn("reason", reason)
    )
