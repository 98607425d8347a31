"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dockcast.session import build_session
from dockcast.sources.storage import Journal
from dockcast.sources.tables import SCHEMAS
from tests import odd_tables
from tests.building import SimulatedCrash, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "dockcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with nulls, ties, duplicates, boundary values and malformed text."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, getattr(odd_tables, name)())
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)


@pytest.fixture
def interrupt(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that injects a crash just before the next commit to a table whose path contains a substring."""
    original_write, target_paths = Journal.write, []

    def write_or_fail(journal: Journal, version: int, record: dict) -> None:
        if target_paths and target_paths[0] in journal.path:
            raise SimulatedCrash(target_paths.pop())
        original_write(journal, version, record)

    monkeypatch.setattr(Journal, "write", write_or_fail)
    return target_paths.append
