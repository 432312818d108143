from __future__ import annotations

import os
import threading
from functools import cache
from pathlib import Path

import pytest

from guildhall.plans.reporting import rebuild_report
from guildhall.queries.workspace import create_working_copy
from guildhall.session import start_session
from guildhall.sources.scratch import Scratch
from guildhall.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import TODAY, write_tables

# Spark aborts a stage after four consecutive shuffle fetch failures.
LOSSES = 3


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Hadoop spawns a process for each local file it writes, so skip the extra checksum files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def copy_with_report(spark):
    """Return a factory for fresh copies of a directory's tables and their report, which is built only once."""

    @cache
    def get_root_with_report(data_dir: str) -> str:
        warehouse = create_working_copy(spark, data_dir)
        with warehouse.transaction() as tx:
            rebuild_report(tx, TODAY)
        return warehouse.root.path

    return lambda data_dir: create_working_copy(spark, get_root_with_report(data_dir))


@pytest.fixture
def make_warehouse(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from rows keyed by table name. All other tables are empty."""
    return lambda **tables: Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("warehouse"), **tables)
    )


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def losing_shuffles(spark):
    """Simulate executor loss by dropping all shuffle output after each new shuffle write, up to `LOSSES` times."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    lost_shuffle_ids = []
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1

    def drop_shuffle_output() -> None:
        while len(lost_shuffle_ids) < LOSSES and not stop_event.wait(0.01):
            shuffle_id = first_shuffle_id + len(lost_shuffle_ids)
            if tracker.getNumAvailableOutputs(shuffle_id):
                tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
                lost_shuffle_ids.append(shuffle_id)

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
    assert lost_shuffle_ids
