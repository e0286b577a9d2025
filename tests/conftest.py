"""Shared fixtures for Spark sessions and source data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_sources
from tests.rows import StagedDataFactory, write_sources
from tillhouse.session import build_session

# Results must not depend on time zone or locale, so the tests use unusual ones: a time zone with
# a 30-minute DST shift, and the Turkish locale, where "I" lowercases to a dotless i.
_SPARK_CONFIG = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
    "spark.driver.extraJavaOptions": "-Duser.language=tr -XX:+UseParallelGC",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
}

# The inputs are tiny, so these settings trade throughput for faster query startup.
_FAST_STARTUP_CONFIG = {
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    catalog_config = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    session = build_session(_SPARK_CONFIG | _FAST_STARTUP_CONFIG | catalog_config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_out(spark: SparkSession) -> SparkSession:
    """Return a session with partition coalescing and auto-broadcast off to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def shop(spark: SparkSession) -> StagedDataFactory:
    return StagedDataFactory(spark)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir: str) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_dir: str) -> str:
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_sources()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Iterator[str]:
    """Yield a per-test warehouse path, then drop any schemas the test created."""

    def get_schema_names() -> set[str]:
        return {name for (name,) in spark.sql("SHOW SCHEMAS").collect()}

    existing_schemas = get_schema_names()
    yield str(tmp_path / "ware house")
    for name in get_schema_names() - existing_schemas:
        spark.sql(f"DROP SCHEMA {name} CASCADE")
