"""Shared fixtures: one local Spark session and the folder of landed test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table sets (and the small ``odd`` set with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tillroll.session import build_session

    session = build_session("local[8]", shuffle_partitions=8, app_name="tillroll-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tillroll-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()
