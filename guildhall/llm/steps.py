"""Shared operator utilities: size-bounded batches, document keys, and materialization of intermediate results."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.llm.arrays import lengths_to_offsets, find_run_starts
from guildhall.sources.scratch import Scratch
from guildhall.tasks import Batches, Columns

SLICE_BYTES = 2 << 20
NULL_ID_KEY = 2**63 - 1
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slice_batches(
    batches: Iterable[pa.RecordBatch], *large_columns: str, size: int = SLICE_BYTES
) -> Batches:
    """Slice batches to about `size` bytes across `large_columns` to bound task memory. Rows are never split."""
    for batch in batches:
        row_bytes = sum(_bytes_per_row(batch[name]) for name in large_columns)
        boundaries = [
            *find_run_starts(lengths_to_offsets(row_bytes)[:-1] // size),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def _bytes_per_row(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return (
            column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            * column.type.value_type.byte_width
        )
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.column_names, batch.columns))


def document_key() -> list[Column]:
    """Return a non-null, two-column key that distinguishes documents even when `doc_id` is null or duplicated.

    Sorting by this key orders ids ascending, with nulls last.
    """
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(NULL_ID_KEY)).alias("id_key"),
        F.xxhash64(doc_id, "text").alias("row_key"),
    ]


class StepMaterializer(Scratch):
    """Scratch storage for steps with corpus-sized shuffles.

    Materialized steps are never recomputed, so their shuffle files are deleted immediately to free executor disk space.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(df)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
