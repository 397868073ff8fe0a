import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import override_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks, as a cluster would.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins for the duration of the test."""
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
