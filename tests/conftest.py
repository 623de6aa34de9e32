import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sitegauge.session import build_session
from tests.made_up import EdgeCaseTableGenerator, write_tables

# The tests run thousands of tiny jobs. These options reduce per-job startup overhead without affecting query plans.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
SMALL_JOB_SETTINGS = {
    "spark.broadcast.blockSize": "128k",
    "spark.buffer.pageSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={spark_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            **SMALL_JOB_SETTINGS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Return a session that forces large-table execution paths on small tables and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.files.openCostInBytes", "1k")
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return EdgeCaseTableGenerator().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def setting(
    request, spark, sample_dir, strained_spark, awkward_dir
) -> tuple[SparkSession, str]:
    """Return (session, data directory): sample data on the default session, then edge cases on ``strained_spark``."""
    return (
        (spark, sample_dir)
        if request.param == "sample"
        else (strained_spark, awkward_dir)
    )
