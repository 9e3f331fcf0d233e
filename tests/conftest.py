"""Shared fixtures. TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from marketflow import Market, build_session
from marketflow.plans.slicing import MIN_ROWS_SETTING
from marketflow.plans.staging import scratch_scope
from tests.support import markets
from tests.support.faults import Faults


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # On datasets this small, the optimising JIT compiler costs far more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Slice even tiny inputs so that the logic for merging slices is always exercised.
        MIN_ROWS_SETTING: "1",
    }
    session = build_session("marketflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def stop_at_commit():
    with Faults().installed() as faults:
        yield faults.stop_at_commit


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_tables(samples):
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows():
    return markets.make_edge_case_market(seed=7)


@pytest.fixture(scope="session")
def awkward_tables(awkward_rows, tmp_path_factory):
    return markets.write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return markets.write_tables(tmp_path_factory.mktemp("empty"), markets.DIMENSIONS)


@pytest.fixture
def market_of(spark, tmp_path):
    """Return a function that adds rows to a per-test market seeded with only dimension tables."""
    input_dir = markets.write_tables(tmp_path / "input", markets.DIMENSIONS)

    def add_rows(**tables):
        return Market(spark, markets.write_tables(input_dir, tables))

    return add_rows
