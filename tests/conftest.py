"""Shared fixtures: one local Spark session for the whole run, the test
data folder (from TEST_DATA_DIR, which holds sf0.001, sf0.01 and sf0.1),
and a scratch folder used as the session's checkpoint folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parent.parent
sys.path.insert(0, str(REPO))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="salesmart-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    from salesmart.session import build_session

    session = build_session(
        "local[*]", app_name="salesmart-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
