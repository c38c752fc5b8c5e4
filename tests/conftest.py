import os
import sys

import pytest
from pyspark import cloudpickle

import tests
from airledger.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

cloudpickle.register_pickle_by_value(tests)

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
if sys.platform == "linux":
    # Page faults and process creation are expensive in a VM, and Hadoop spawns a process per file.
    FAST_STARTUP_JVM_OPTIONS += " -XX:+UseTransparentHugePages -XX:ParallelGCThreads=2"
    FAST_STARTUP_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession that retries a failed task once.

    The session time zone has a half-hour offset and observes DST; results must not depend on it.
    """
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            # Match cluster behavior: tasks cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def ordinary_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
