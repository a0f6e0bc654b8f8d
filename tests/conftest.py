import os
from pathlib import Path

import pytest

from playmart.session import build_session
from playmart.warehouse import Warehouse
from tests import awkward_data
from tests.support import changed_settings, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks and uses a non-UTC time zone to catch zone-dependent results."""
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(root / "checkpoints"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Fail on a missing join condition instead of silently producing a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.driver.memory": "6g",
            # Skipping checksum files halves the time spent on the many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, as if every table exceeded the threshold."""
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
