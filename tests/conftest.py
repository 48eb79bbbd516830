"""Shared fixtures for the Spark session, test data directories and settings."""

import os
from pathlib import Path

import pytest

from ringsieve.session import build_session
from ringsieve.settings import ModelSizes, Settings
from tests.support import write_dirty_warehouse, write_warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ringsieve-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a time zone with daylight saving time to expose arithmetic that wrongly depends on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample warehouse of about 7,000 orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory):
    """Return the path to a dirty copy of the sample: nulls in every nullable column, duplicates and shuffled rows."""
    return write_dirty_warehouse(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def warehouse(tmp_path):
    """Return a factory that writes rows as a warehouse and returns its path. Omitted tables are empty."""
    return lambda **tables: write_warehouse(tmp_path / "warehouse", **tables)


@pytest.fixture
def settings(tmp_path):
    """Return default settings with a per-test output directory."""
    return Settings(output_dir=str(tmp_path / "output"))


@pytest.fixture
def quick_settings(tmp_path):
    """Return settings with few trees, for tests of pipeline integration rather than model quality."""
    return Settings(
        output_dir=str(tmp_path / "output"), sizes=ModelSizes(30, 30, 4, 8, 4, 8, 4)
    )
