"""Shared Spark session and input table fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from driftwatch.session import CHECKPOINT_DIR_CONF, create_local_session
from driftwatch.sources.workspace import Workspace
from tests.odd_tables import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
        # A half-hour UTC offset and an April DST change expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        # Use a small batch size so the test tables span multiple Arrow batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        "spark.log.level": "FATAL",
    }
    session = create_local_session(conf=conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_dir() -> str:
    """Return the directory of the provided input tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return build_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(
    odd_rows: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write small tables with nulls, ties, duplicates and boundary values, in three files each."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows, files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes input tables to a new directory; omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))
