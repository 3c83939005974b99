"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from epispark.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def small(root) -> str:
    return f"{root}/sf0.001"


@pytest.fixture(scope="session")
def medium(root) -> str:
    return f"{root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="epispark-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Tests may run where no shared folder is configured; give them their own.
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="epispark-tests-"))
    yield session
    session.stop()
