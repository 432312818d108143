"""Land a delivery in source tables discovered from a Spark catalogue, so that a new site needs no code changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.operators.frames import union_all
from guildhall.operators.landing import (
    check_records,
    extract_file_headers,
    build_file_pattern,
    value_columns,
)
from guildhall.session import run_concurrently
from guildhall.sources.delivery import read_delivery
from guildhall.sources.literals import create_literal_df, create_empty_df
from guildhall.sources.scratch import Scratch
from guildhall.tables import REJECTED_RECORDS, Table

SOURCE_PREFIX = "source"
QUARANTINE_COLUMNS = {"schema_name": "string"} | REJECTED_RECORDS.types
SUMMARY_COLUMNS = {
    "schema_name": "string",
    "table_name": "string",
    "column_count": "int",
    "file_count": "bigint",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
}


def discover_source_tables(
    spark: SparkSession, catalogue: str
) -> dict[str, list[Table]]:
    """Return the table definitions of each schema whose name starts with 'source', excluding views."""
    schemas = (
        row[0].strip("`")
        for row in spark.sql(
            f"SHOW SCHEMAS IN {_quote_identifier(catalogue)}"
        ).collect()
    )
    return {
        schema: [
            Table(
                entry.name,
                dict(
                    spark.table(_quote_identifier(catalogue, schema, entry.name)).dtypes
                ),
            )
            for entry in spark.catalog.listTables(_quote_identifier(catalogue, schema))
            if not entry.isTemporary and entry.tableType != "VIEW"
        ]
        for schema in schemas
        if schema.startswith(SOURCE_PREFIX)
    }


def land_in_catalogue(
    spark: SparkSession, catalogue: str, delivery: str, quarantine_path: str
) -> DataFrame:
    """Overwrite every table from `discover_source_tables` with the delivered data. Tables with no files are truncated.

    Rejected records are appended to `quarantine_path` as Parquet. No table is modified until the whole delivery
    has been parsed, and a run that fails after that can be completed by rerunning it. Returns the counts sorted by
    schema and table, with one row of zeros for each schema that has no tables.
    """
    tables_by_schema = discover_source_tables(spark, catalogue)
    targets = [
        (schema, table)
        for schema, tables in tables_by_schema.items()
        for table in tables
    ]
    with Scratch(spark) as scratch:
        records = read_delivery(
            spark,
            delivery,
            scratch,
            build_file_pattern([table for _, table in targets]),
        )

        def validate_table(table: Table) -> tuple[int, DataFrame]:
            headers = scratch.keep(extract_file_headers(records, [table]))
            return headers.count(), scratch.keep(check_records(records, headers, table))

        def write_table(
            schema: str, table: Table, file_count: int, df: DataFrame
        ) -> tuple:
            accepted = df.filter(F.isnull("reason")).select(*value_columns(table))
            accepted.write.insertInto(
                _quote_identifier(catalogue, schema, table.name), overwrite=True
            )
            counts = df.agg(F.count_if(F.isnull("reason")), F.count("reason")).first()
            return schema, table.name, len(table.columns), file_count, *counts

        validated = run_concurrently(
            spark, *(partial(validate_table, table) for _, table in targets)
        )
        rejected = (
            df.filter(F.isnotnull("reason")).select(
                F.lit(schema).alias("schema_name"), *REJECTED_RECORDS.columns
            )
            for (schema, _), (_, df) in zip(targets, validated)
        )
        summary = run_concurrently(
            spark,
            *(
                partial(write_table, *target, *result)
                for target, result in zip(targets, validated)
            ),
        )
        union_all(
            [create_empty_df(spark, QUARANTINE_COLUMNS), *rejected]
        ).write.parquet(quarantine_path, mode="append")
    summary += [
        (schema, None, 0, 0, 0, 0)
        for schema, tables in tables_by_schema.items()
        if not tables
    ]
    return create_literal_df(spark, SUMMARY_COLUMNS, summary).orderBy(
        "schema_name", "table_name"
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
