"""Shared fixtures, including the session-scoped SparkSession and synthetic tables."""

import pytest

from tallymill.operators.joins import BROADCAST_BYTES_SETTING
from tallymill.session import get_local_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import settings, get_shared_tables_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    test_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The inputs are too small to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    session = get_local_session(cores=4, task_attempts=2, **test_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small results span multiple tasks and files, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture
def little_memory(spark):
    """Lower the broadcast thresholds so almost no lookup table can be broadcast in full."""
    broadcast_conf = {
        BROADCAST_BYTES_SETTING: 400,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, broadcast_conf):
        yield


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["generated", "awkward"])
def any_tables(request, awkward_tables) -> str:
    return (
        awkward_tables
        if request.param == "awkward"
        else get_shared_tables_dir("sf0.01")
    )
