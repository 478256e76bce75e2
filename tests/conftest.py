"""Fixtures for the shared Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from ledgersift.session import start_session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = start_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.1")
