"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest

from mailclock.session import build_session
from tests import awkward_tables
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a dataset large enough for the models to learn the signal."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {name: [] for name in awkward_tables.generate_tables()}
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf):
    for key, value in LARGE_DATA_SETTINGS.items():
        set_conf(key, value)
