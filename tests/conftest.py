"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from civicmart.runtime.session import build_local_session
from tests.awkward import make_edge_case_tables
from tests.building import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    # Start outside the repository so Python workers can't import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_local_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def land(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Provide a function that appends one file per input table and returns the input directory."""
    return lambda **tables: write_tables(tmp_path / "inputs", **tables)


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, list[dict]], DataFrame]:
    """Provide a function that builds a DataFrame with the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(make_arrow_table(name, rows))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
