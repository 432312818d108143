"""Scratch storage for intermediate results, in the shared directory configured by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from guildhall.sources.files import TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="guildhall-"))
    return sc.getCheckpointDir()


class Scratch:
    """A private subdirectory of the shared checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it persists, like a checkpoint, because a
    DataFrame returned to the caller may still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return self._folder.resolve(uuid.uuid4().hex)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as Parquet and read it back.

        This truncates lineage, and the result survives executor loss. Spark also knows its actual size, so it
        broadcasts the result only if it is small, and can otherwise split hot keys in a join with it.
        """
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
