"""Shared fixtures for the local Spark session and the test data directories."""

import os
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from starsift.schemas import TABLES
from starsift.session import build_session
from starsift.sources.filesystem import Folder
from starsift.sources.tables import read_tables
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.helpers import Stopped


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # A time zone with DST exposes accidental conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of realistic tables with a few thousand reviews each."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small tables with nulls, duplicates, hot keys and malformed values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> SimpleNamespace:
    """The edge-case tables as DataFrames, accessible by table name."""
    return SimpleNamespace(
        **dict(zip(TABLES, read_tables(spark, awkward_dir, *TABLES)))
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of tables that are empty except for one row in ``banks``."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"banks": [(1, "Alpha Bank", None)]}
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Fail a job once, after it writes a table's data files but before it commits them."""

    def inject_failure(table_name: str, after: int = 0) -> None:
        create_marker = Folder.create_marker
        call_counter = count()

        def fail_once(folder: Folder, *marker_args: str) -> bool:
            if (
                folder.path.endswith(f"/{table_name}/commits")
                and next(call_counter) == after
            ):
                raise Stopped
            return create_marker(folder, *marker_args)

        monkeypatch.setattr(Folder, "create_marker", fail_once)

    return inject_failure
