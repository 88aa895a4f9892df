"""Shared test fixtures, including a Spark session and three sets of exported tables."""

import os
from unittest.mock import patch

import pytest

from tests.awkward_tables import write_edge_case_tables
from yearline.operators.skew import HOT_ROWS_SETTING
from yearline.plans.warehouse import Warehouse
from yearline.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a small session with a non-UTC time zone to catch time-zone-dependent results."""
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(8, settings)
    sc = session.sparkContext
    sc.setLogLevel("OFF")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark config; restore the original values on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_way(request, settings):
    """Run a test twice: with default settings, and with every multi-row group treated as skewed."""
    if request.param == "sliced groups":
        settings({HOT_ROWS_SETTING: 1, "spark.sql.shuffle.partitions": 8})


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path))


@pytest.fixture(scope="session")
def stop_after():
    """Return a patch factory that simulates a killed job by raising after a method completes."""

    def patch_method(cls: type, method_name: str):
        method = getattr(cls, method_name)

        def call_then_raise(*args):
            method(*args)
            raise InterruptedError("stopped on purpose")

        return patch.object(cls, method_name, call_then_raise)

    return patch_method


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of production-like exported tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small exported tables with frequent edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty exported tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_dir, empty=True)
    return str(data_dir)
