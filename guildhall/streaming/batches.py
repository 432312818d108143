"""Exactly-once micro-batch writes to the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from guildhall.plans.maintenance import merge_small_segments
from guildhall.sources.warehouse import Transaction, Warehouse
from guildhall.tables import ALL_TABLES, Table


@dataclass(frozen=True)
class Pace:
    """Trigger, rate limit and compaction settings for a file stream.

    Without an `interval`, such as '1 minute', the stream processes the available data and stops. A batch reads up
    to `batch_files` files or, if that is unset, up to `batch_bytes`; the rest is deferred to the next batch. Each
    batch writes a few small files, which are compacted every `merge_every` batches.
    """

    interval: str | None = None
    batch_files: int | None = None
    batch_bytes: int = 256 << 30
    merge_every: int = 30

    def reader(self, spark: SparkSession) -> DataStreamReader:
        if self.batch_files:
            return spark.readStream.option("maxFilesPerTrigger", self.batch_files)
        return spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)


def read_table_stream(
    spark: SparkSession, path: str, table: Table, options: Pace
) -> DataFrame:
    """Stream rows from the Parquet files arriving at `path`, which may be a directory or a single file."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # Spark can stream from a single file only if the path is a glob pattern.
    return (
        options.reader(spark)
        .schema(table.schema)
        .parquet(f"{parent or '.'}/{{{name}}}")
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    options: Pace,
) -> StreamingQuery:
    """Start a query that runs `process_batch` on each micro-batch, in a transaction that also records the batch ID.

    On restart, Spark resumes from its checkpoint and may replay the last batch. If that batch was
    committed it is skipped; otherwise none of its writes are visible and it is reprocessed.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs and the query ID are both scoped to a checkpoint, so a new checkpoint resets both.
        progress_key = f"stream {name} {warehouse.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with warehouse.transaction() as tx:
            if batch_id > tx.marks.get(progress_key, -1):
                process_batch(tx, batch_df)
                tx.marks[progress_key] = batch_id
                if (batch_id + 1) % options.merge_every == 0:
                    _merge_small_files(tx, options)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", warehouse.root.resolve(f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def _merge_small_files(tx: Transaction, options: Pace) -> None:
    for table in (*ALL_TABLES, *(table.corrections for table in ALL_TABLES)):
        if table.name in tx.tables:
            merge_small_segments(
                tx, table, most_segments=max(options.merge_every // 2, 1)
            )
