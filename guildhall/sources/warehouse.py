"""Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails, and appending exposes partial loads to
readers. So every write goes to a new directory, and a small numbered file in `_commits` lists the directories
that make up each table. Changes become visible to readers only when the next commit file is published.
Files in a warehouse are immutable, and only a purge deletes them.

    <root>/_commits/0000000007.json
    <root>/data/<write>/table=f_orders/part=2023-11/*.parquet

A directory of plain `<table>.parquet` files or directories is treated as a warehouse with no commits yet.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.dates import in_periods, format_period_or_none
from guildhall.sources.files import Folder, TemporaryFolder, get_total_bytes
from guildhall.sources.literals import create_empty_df
from guildhall.sources.scratch import Scratch
from guildhall.tables import ALL_TABLES, DERIVED_TABLES, Table

DEFAULT_PARTITION = "all"


class MissingTable(LookupError):
    """The warehouse has no such table, or there is no warehouse at the path."""


class ConcurrentCommit(RuntimeError):
    """Another job committed after this transaction started. None of this transaction's changes were published.

    Detection is best effort: where a rename can overwrite, as on some object stores, a concurrent writer is missed.
    """


@dataclass(frozen=True)
class Segment:
    """A directory containing rows from one partition of a table.

    Plain Parquet adopted in place has no `partition` and may contain rows from any. In that case `superseded`
    lists the partitions that have since been rewritten, whose rows in this segment are ignored on read.
    """

    path: str
    partition: str | None = None
    superseded: Sequence[str] = ()


def with_partition_columns(table: Table, df: DataFrame) -> DataFrame:
    """Cast `df` to the table's schema and add the `table` and `part` partition columns."""
    typed_df = df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items())
    )
    return typed_df.withColumns(
        {"table": F.lit(table.name), "part": _partition_value(table)}
    )


def rebalance_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance the output of `with_partition_columns` to avoid small files and split skewed partitions across tasks.

    The writer has to sort by partition anyway. A secondary sort by key lets lookups skip most of a file.
    """
    if table.partition_by is None:
        return df
    return df.hint("rebalance", "part").sortWithinPartitions("part", *table.key)


def count_rows_per_partition(table: Table, df: DataFrame) -> dict[str, int]:
    """Count the rows of `df` in each table partition. Collects one entry per month, regardless of row count."""
    return dict(df.groupBy(_partition_value(table)).count().collect())


def resolve_corrections(table: Table, corrections_df: DataFrame) -> DataFrame:
    """Return the latest correction for each key, omitting keys whose latest correction is a delete."""
    latest = F.max_by(F.struct(*table.columns, "removed"), "correction_no").alias(
        "newest"
    )
    return (
        corrections_df.groupBy(*table.key)
        .agg(latest)
        .select("newest.*")
        .filter(~F.col("removed"))
        .drop("removed")
    )


def _partition_value(table: Table) -> Column:
    if table.partition_by is None:
        return F.lit(DEFAULT_PARTITION)
    value = F.col(table.partition_by)
    return (
        value
        if table.types[table.partition_by] == "string"
        else format_period_or_none(value.cast("date"))
    )


def in_partitions(table: Table, partitions: Collection[str]) -> Column:
    if table.partition_by is None or table.types[table.partition_by] == "string":
        return _partition_value(table).isin(sorted(partitions))
    return in_periods(table.partition_by, partitions)


class Snapshot:
    """All tables as of one commit. `marks` holds small metadata entries that jobs use to track their progress."""

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: Mapping[str, Sequence[Segment]],
        marks: Mapping[str, Any],
    ):
        self.spark = spark
        self.version = version
        self.tables = {name: list(segments) for name, segments in tables.items()}
        self.marks = dict(marks)

    def segments(self, table: Table) -> list[Segment]:
        if table.name not in self.tables:
            raise MissingTable(f"The warehouse has no table {table.name}.")
        return self.tables[table.name]

    def is_laid_out(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> bool:
        """Return whether a table, or the given partitions, use only single-partition files. Adopted files may mix them."""
        adopted_segments = [
            segment for segment in self.segments(table) if segment.partition is None
        ]
        return all(
            partitions is not None and set(partitions) <= set(segment.superseded)
            for segment in adopted_segments
        )

    def has_corrections(self, table: Table) -> bool:
        return bool(self.tables.get(table.corrections.name))

    def size(self, table: Table) -> int:
        """Return the total size of a table's files in bytes, without opening them."""
        return get_total_bytes(
            self.spark, (segment.path for segment in self.segments(table))
        )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions, with its declared schema.

        Corrections are merged on read: the latest one for each key replaces the stored row. `plans.merging` keeps
        the corrections small enough to broadcast, which avoids shuffling the stored rows.
        """
        stored_df = self._read_uncorrected(table, partitions)
        if not self.has_corrections(table):
            return stored_df
        corrections_df = self._read_uncorrected(table.corrections, None)
        unchanged_df = stored_df.join(
            F.broadcast(corrections_df.select(*table.key)), list(table.key), "left_anti"
        )
        partition_filter = (
            F.lit(True) if partitions is None else in_partitions(table, partitions)
        )
        return (
            resolve_corrections(table, corrections_df)
            .filter(partition_filter)
            .unionByName(unchanged_df)
        )

    def _read_uncorrected(
        self, table: Table, partitions: Collection[str] | None
    ) -> DataFrame:
        dfs, partitioned_segments = [], []
        for segment in self.segments(table):
            if segment.partition is None:
                dfs.append(self._read_adopted(table, segment, partitions))
            elif partitions is None or segment.partition in partitions:
                partitioned_segments.append(segment)
        if partitioned_segments or not dfs:
            dfs.append(self.read_segments(table, partitioned_segments))
        return reduce(DataFrame.unionByName, dfs)

    def read_segments(self, table: Table, segments: Sequence[Segment]) -> DataFrame:
        """Read the given segments with the table's declared schema."""
        if not segments:
            return create_empty_df(self.spark, table.types)
        return self.spark.read.schema(table.schema).parquet(
            *(segment.path for segment in segments)
        )

    def _read_adopted(
        self, table: Table, segment: Segment, partitions: Collection[str] | None
    ) -> DataFrame:
        df = self.read_segments(table, [segment])
        if partitions is not None:
            return df.filter(
                in_partitions(table, set(partitions) - set(segment.superseded))
            )
        return (
            df.filter(~in_partitions(table, segment.superseded))
            if segment.superseded
            else df
        )


class Transaction(Snapshot):
    """A mutable snapshot. It reads its own writes, which are invisible to other readers until it commits.

    Different threads may write different tables concurrently.
    """

    def __init__(
        self,
        start: Snapshot,
        root: Folder,
        scratch: Scratch,
        own_writes: list[TemporaryFolder],
    ):
        super().__init__(start.spark, start.version + 1, start.tables, start.marks)
        self.scratch = scratch
        self._root, self._own_writes = root, own_writes
        self._lock = threading.Lock()

    def clear(self, table: Table, partitions: Collection[str] | None = None) -> None:
        """Truncate a table, creating it if needed, or truncate only the given partitions."""
        with self._lock:
            if partitions is None or (
                table.partition_by is None and DEFAULT_PARTITION in partitions
            ):
                self.tables[table.name] = []
                self.tables.pop(table.corrections.name, None)
            elif partitions:
                self.tables[table.name] = [
                    (
                        segment
                        if segment.partition
                        else replace(
                            segment,
                            superseded=sorted({*segment.superseded, *partitions}),
                        )
                    )
                    for segment in self.segments(table)
                    if segment.partition not in partitions
                ]

    def retire(self, table: Table, segments: Sequence[Segment]) -> None:
        """Remove segments from a table without deleting their files."""
        with self._lock:
            self.tables[table.name] = [
                segment for segment in self.segments(table) if segment not in segments
            ]

    def append(self, table: Table, df: DataFrame) -> list[Segment]:
        """Append `df` to a table. Returns the new segments, or an empty list if `df` is empty."""
        return self.append_placed(
            rebalance_for_write(table, with_partition_columns(table, df))
        )

    def append_placed(self, df: DataFrame) -> list[Segment]:
        """Append each row to the table and partition given by its `table` and `part` columns, in a single pass."""
        output_dir = TemporaryFolder(self.spark, self._root.resolve("data"))
        self._own_writes.append(output_dir)
        df.write.partitionBy("table", "part").parquet(output_dir.path)
        new_segments = []
        for table_name, table_dir in self._subfolders(output_dir.path, "table"):
            for partition, path in self._subfolders(table_dir, "part"):
                new_segments.append(Segment(self._root.resolve(path), partition))
                with self._lock:
                    self.tables.setdefault(table_name, []).append(new_segments[-1])
        return new_segments

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite a table, or only the given partitions, with `df`, which may read from the same table."""
        self.clear(table, partitions)
        self.append(table, df)

    def share(self, table: Table, segments: Sequence[Segment]) -> None:
        """Add another table's segments to this unpartitioned table by reference, without copying data."""
        with self._lock:
            self.segments(table).extend(
                Segment(segment.path, DEFAULT_PARTITION) for segment in segments
            )

    def _subfolders(self, parent_dir: str, column: str) -> list[tuple[str, str]]:
        names = (
            name
            for name in self._root.names(parent_dir)
            if name.startswith(f"{column}=")
        )
        return [
            (unquote(name.partition("=")[2]), f"{parent_dir}/{name}") for name in names
        ]


class Warehouse:
    """The tables under one root directory.

    Any number of processes may read, but only one may write at a time. Transactions from jobs that share this object,
    such as several streams in one session, are serialised by a lock. `own_writes` lists the directories they created.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.own_writes: list[TemporaryFolder] = []
        self._seen = 0
        self._turn = threading.RLock()

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the warehouse at `root`, creating an empty table for each one that is missing."""
        warehouse = cls(spark, root)
        with warehouse.transaction() as tx:
            for table in ALL_TABLES:
                tx.tables.setdefault(table.name, [])
        return warehouse

    def branch(self, root: str) -> Warehouse:
        """Create a zero-copy clone of this warehouse at `root`."""
        current = self.snapshot()
        branch = Warehouse(self.spark, root)
        branch._publish(Snapshot(self.spark, 1, current.tables, current.marks))
        return branch

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest commit."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, 0, self._plain_tables(), {})
        commit = json.loads(self.root.read_text(_commit_file(version)))
        tables = {
            name: [
                Segment(**entry | {"path": self.root.resolve(entry["path"])})
                for entry in entries
            ]
            for name, entries in commit["tables"].items()
        }
        empty_derived_tables = {table.name: [] for table in DERIVED_TABLES}
        return Snapshot(
            self.spark, version, empty_derived_tables | tables, commit["marks"]
        )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self.snapshot().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit. Nothing is committed if the block raises."""
        with self._turn, Scratch(self.spark) as scratch:
            start = self.snapshot()
            tx = Transaction(start, self.root, scratch, self.own_writes)
            yield tx
            if (tx.tables, tx.marks) != (start.tables, start.marks):
                self._publish(tx)

    def _latest_version(self) -> int:
        if not self._seen:
            matches = (
                re.fullmatch(r"(\d+)\.json", name)
                for name in self.root.names("_commits")
            )
            self._seen = max((int(match[1]) for match in matches if match), default=0)
        while self.root.exists(_commit_file(self._seen + 1)):
            self._seen += 1
        return self._seen

    def _plain_tables(self) -> dict[str, list[Segment]]:
        tables: dict[str, list[Segment]] = {table.name: [] for table in DERIVED_TABLES}
        root_entries = self.root.names()
        existing_tables = [
            table.name
            for table in ALL_TABLES
            if f"{table.name}.parquet" in root_entries
        ]
        tables |= {
            name: [Segment(self.root.resolve(f"{name}.parquet"))]
            for name in existing_tables
        }
        return tables if existing_tables else {}

    def _publish(self, snapshot: Snapshot) -> None:
        tables = {
            name: [
                asdict(
                    replace(
                        segment, path=segment.path.removeprefix(f"{self.root.path}/")
                    )
                )
                for segment in segments
            ]
            for name, segments in snapshot.tables.items()
        }
        commit = json.dumps({"tables": tables, "marks": snapshot.marks}, indent=1)
        try:
            self.root.publish(_commit_file(snapshot.version), commit.encode())
        except FileExistsError as exc:
            raise ConcurrentCommit(
                f"Commit {snapshot.version} of {self.root.path} exists."
            ) from exc


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"
