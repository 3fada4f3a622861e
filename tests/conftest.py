"""Shared fixtures: the Spark session and the datasets that jobs are tested on."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import small_tables
from tests.support import Tables
from topicmill.cli import SESSION_SETTINGS
from topicmill.plans.joins import BROADCAST_SETTING

BUILT = "built"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{BUILT},sf0.01",
        help=f"folders of TEST_DATA_DIR to run the jobs on; '{BUILT}' is made by the tests",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Keep small inputs spread over several partitions to exercise partition boundaries.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
        .config("spark.sql.session.timeZone", "Asia/Shanghai")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    )
    # Start Spark from a temp directory so workers cannot import the package, as on a real cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built(tmp_path_factory) -> Tables:
    """Small synthetic tables with known topics and a full range of edge-case rows."""
    return Tables.write(tmp_path_factory.mktemp(BUILT), **small_tables.build_tables())


@pytest.fixture
def supplied() -> Tables:
    """The reference dataset used to compute quality metrics."""
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tables(request, built) -> Tables:
    if request.param == BUILT:
        return built
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def no_broadcast(spark):
    """Lower the broadcast threshold to force operators onto their large-input code path."""
    spark.conf.set(BROADCAST_SETTING, "200")
    yield
    spark.conf.unset(BROADCAST_SETTING)
