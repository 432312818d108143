"""Streaming ingestion of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from guildhall.operators.landing import file_pattern
from guildhall.plans.landing import append_records
from guildhall.sources.delivery import extract_file_lines, assemble_records
from guildhall.sources.warehouse import Transaction, Warehouse
from guildhall.streaming.batches import Pace, start_stream
from guildhall.tables import Table


def land_arriving_files(
    warehouse: Warehouse, input_dir: str, table: Table, options: Pace = Pace()
) -> StreamingQuery:
    """Watch `input_dir` for a source table's files, append each file's rows once and quarantine invalid records.

    Files must appear atomically, so write each under a temporary name and then rename it.
    """

    def ingest_batch(tx: Transaction, lines_df: DataFrame) -> None:
        append_records(tx, assemble_records(lines_df, tx.scratch), [table])

    text_df = options.reader(warehouse.spark).text(
        input_dir, lineSep="\n", pathGlobFilter=file_pattern(table)
    )
    return start_stream(
        warehouse,
        f"land_{table.name}",
        extract_file_lines(text_df),
        ingest_batch,
        options,
    )
