"""Shared fixtures: one local Spark session for the whole run."""

from __future__ import annotations

import tempfile

import pytest

from shelfwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="shelfwatch-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-test-"))
    yield session
    session.stop()
