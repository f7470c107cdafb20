"""Shared fixtures: one local Spark session for the whole run."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from cardpulse.session import configure

    scratch = tempfile.mkdtemp(prefix="cardpulse-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cardpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="cardpulse-case-")
