"""Helpers for running vectorised Python functions in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from guildhall.sources.files import TemporaryFolder
from guildhall.sources.scratch import get_checkpoint_dir

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]
"""Equal-length Arrow arrays, NumPy arrays or lists, keyed by column name."""

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_BYTES = 8 << 20
_DISTRIBUTION_LOCK = Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, converting the column dicts it yields to record batches matching `schema`."""
    distribute_package(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    column_names = df.columns
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch.rename_columns(column_names) for batch in batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    # Use positional column names because `mapInArrow` treats a dot in a name as struct field access.
    return df.toDF(*(f"column{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per SparkContext, so that it need not be installed on them.

    Also set a small Arrow batch size unless the session has configured one. For these workloads, Spark's default
    only increases memory usage, both in the JVM and in each Python worker.
    """
    if spark.conf.get(ARROW_BATCH_SIZE_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_SIZE_KEY, DEFAULT_ARROW_BATCH_BYTES)
    with _DISTRIBUTION_LOCK:
        _add_package_archive(spark.sparkContext)


@cache
def _add_package_archive(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    spark = SparkSession.active()
    archive_name = f"{package_dir.name}-code.zip"
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    temp_dir.publish(archive_name, archive.getvalue())
    context.addPyFile(temp_dir.resolve(archive_name))
