"""Shared fixtures for Spark sessions, warehouses and source data folders."""

import pytest
from pyspark.sql import SparkSession

from tests.hostile import generate_edge_case_tables
from tests.support import write_tables
from tillhouse import Warehouse
from tillhouse.session import RECOMMENDED_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session in a time zone with DST gaps and a skipped calendar day, neither of which may affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = RECOMMENDED_SETTINGS | {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark):
    """Session with auto-broadcast and partition coalescing disabled, so small inputs are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hostile"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
