"""Shared fixtures: a local session and the folder of input tables.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01, sf0.1 and
odd table sets.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pageflow.session import build_session

CLOCK = "2024-01-31T06:00:00+00:00"
SPAN_START = "2023-09-01"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "pageflow-tests", {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.pageflow.clock": CLOCK,
        "spark.pageflow.span_start": SPAN_START,
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pageflow-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
