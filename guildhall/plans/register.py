"""The load register. Warehouse writes require an open load, and each row gets that load's timestamp."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.dates import timestamp_ntz_literal
from guildhall.sources.literals import create_literal_df
from guildhall.sources.warehouse import Snapshot, Transaction
from guildhall.tables import LOAD_REGISTER

log = logging.getLogger(__name__)

OPEN_LOAD = "open_load"


class NoOpenLoadError(RuntimeError):
    """Raised when loading a table without an open load."""


@dataclass(frozen=True)
class Load:
    id: int
    time: datetime

    @classmethod
    def following(cls, register_df: DataFrame, time: datetime) -> Load:
        """Return the next load, with the maximum id plus one, or 1 for an empty register. Id gaps are never filled."""
        last_row = register_df.select("id").orderBy(F.desc("id")).first()
        return cls(last_row.id + 1 if last_row else 1, time)

    def register_row(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(spark, LOAD_REGISTER.types, [(self.id, self.time)])

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("load_dttm", timestamp_ntz_literal(self.time))


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def open_load(tx: Transaction, time: datetime) -> Load:
    """Append the next load to the register. It stays open until it is closed, even across restarts."""
    load = Load.following(tx.read(LOAD_REGISTER), time)
    tx.append(LOAD_REGISTER, load.register_row(tx.spark))
    tx.marks[OPEN_LOAD] = {"id": load.id, "time": time.isoformat()}
    log.info("Opened load %d at %s", load.id, time)
    return load


def close_load(tx: Transaction) -> None:
    tx.marks.pop(OPEN_LOAD, None)


@contextmanager
def one_load(tx: Transaction, time: datetime | None = None) -> Iterator[Load]:
    """Open and close a load within one transaction. `time` defaults to the current UTC time.

    A load that is already open, whether running or interrupted, is restored on exit and can still be completed.
    """
    previous_open_load = tx.marks.get(OPEN_LOAD)
    yield open_load(tx, time or utc_now())
    close_load(tx)
    if previous_open_load:
        tx.marks[OPEN_LOAD] = previous_open_load


def current_load(snapshot: Snapshot) -> Load | None:
    load_metadata = snapshot.marks.get(OPEN_LOAD)
    return (
        Load(load_metadata["id"], datetime.fromisoformat(load_metadata["time"]))
        if load_metadata
        else None
    )


def require_open_load(snapshot: Snapshot) -> Load:
    load = current_load(snapshot)
    if load is None:
        raise NoOpenLoadError("Open a load before writing to the warehouse's tables.")
    return load


def load_time(snapshot: Snapshot, loads_back: int = 0) -> datetime | None:
    """Return the latest distinct load timestamp, or the one `loads_back` before it, or None if there is none."""
    load_times_df = (
        snapshot.read(LOAD_REGISTER)
        .select("load_dttm")
        .distinct()
        .orderBy(F.desc("load_dttm"))
    )
    latest_rows = load_times_df.take(loads_back + 1)
    return latest_rows[loads_back][0] if len(latest_rows) > loads_back else None
