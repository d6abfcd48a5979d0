import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spintally.session import build_session
from spintally.sources import folders
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone far from UTC to expose any dependence on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "spintally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables, large enough to evaluate estimates and models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with many nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def home(tmp_path: Path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "home")


@pytest.fixture
def restart_program(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a function that simulates a process restart by clearing the registry of written folders."""
    return lambda: monkeypatch.setattr(folders, "_reserved", set())
