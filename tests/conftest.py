import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.support.awkward import write_edge_case_export
from tests.support.exports import write_export
from tillstar.session import build_session
from tillstar.storage.lakehouse import Lakehouse

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The suite runs thousands of small jobs that are too short to benefit from the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Results must not depend on the system time zone.
_NON_UTC_JVM_OPTION = "-Duser.timezone=Asia/Kolkata"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} {_NON_UTC_JVM_OPTION} -Dderby.system.home={scratch_dir}",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled, so small inputs exercise the shuffle paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def elsewhere(spark):
    """Return a session with a non-UTC time zone and ANSI mode disabled. Results must not depend on either."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture
def lakehouse(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_export(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))
