"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from sluicebox.operators.timeline import MAX_GROUP_ROWS
from sluicebox.session import CHECKPOINT_DIR, build_session
from sluicebox.sources.warehouse import Warehouse
from tests.awkward_export import EdgeCaseExportGenerator
from tests.builders import RawZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Generate the edge-case export and return its directory."""
    return EdgeCaseExportGenerator(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def raw(tmp_path) -> RawZone:
    return RawZone(tmp_path / "raw")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small keys", "hot keys"])
def key_sizes(request, configure):
    """Run a test twice: with regular windows, and treating keys with over two rows as hot keys."""
    if request.param == "hot keys":
        configure({MAX_GROUP_ROWS: 2})
