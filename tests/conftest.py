"""Shared fixtures for the Spark session, sample tables and temporary stores."""

import os
from pathlib import Path

import pytest

from fleetjolt.session import CHECKPOINT_SETTING, build_session
from fleetjolt.sources.store import Store
from fleetjolt.sources.versioned import VersionedTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_SETTING: str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run a lot of generated code only once, so the optimising JIT compiler just adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn600m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def fail_once(monkeypatch):
    """Make the next write to a named table fail, simulating an interrupted job."""

    def inject_failure(table_name: str) -> None:
        original_write = VersionedTable._write

        def failing_write(table, rows, kind):
            if not table.path.endswith(f"/{table_name}"):
                return original_write(table, rows, kind)
            monkeypatch.setattr(VersionedTable, "_write", original_write)
            raise OSError("stopped on purpose")

        monkeypatch.setattr(VersionedTable, "_write", failing_write)

    return inject_failure
