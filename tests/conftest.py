"""Shared fixtures for the Spark session and the input table folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterhouse.session import start_session
from tests.odd_tables import write_edge_case_tables
from tests.records import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    session = start_session(
        local_cores=8,
        config={
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            # These two settings let the many small jobs share the codegen cache.
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Input folders by dataset: ``sample`` data, edge cases (``odd``), and ``empty`` tables."""
    return {
        "sample": str(data_dir / "sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), zones=[], payment_types=[], rate_codes=[]
        ),
    }


@pytest.fixture(params=["sample", "odd"])
def folder(request: pytest.FixtureRequest, folders: dict[str, str]) -> str:
    """The input folder of each non-empty dataset."""
    return folders[request.param]


@pytest.fixture
def location(tmp_path: Path) -> str:
    """A warehouse path containing characters that are special in paths, URIs and globs."""
    return str(tmp_path / "ware house [1]")
