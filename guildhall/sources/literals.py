"""Small literal DataFrames, built in the JVM to avoid starting a Python worker."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_empty_df(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in column_types.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def create_literal_df(
    spark: SparkSession,
    column_types: Mapping[str, str],
    rows: Iterable[Sequence[object]],
) -> DataFrame:
    rows_json = json.dumps(
        [dict(zip(column_types, row, strict=True)) for row in rows], default=str
    )
    fields = ", ".join(f"{column}: {dtype}" for column, dtype in column_types.items())
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
