import os
from pathlib import Path

import pytest

from channelwise import BusinessModel, build_session
from tests import worked_example
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled, so joins shuffle as they do at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def test_data():
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def awkward_model(spark, awkward_dir):
    return BusinessModel.read(spark, awkward_dir)


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), worked_example.TABLES)


@pytest.fixture(scope="session")
def example(spark, example_dir):
    return BusinessModel.read(spark, example_dir)
