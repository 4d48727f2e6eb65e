"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from mirrorfolio.session import build_local_session


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=8, shuffle_partitions=8, app_name="mirrorfolio-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the small odd-row copy)."""
    return os.environ["TEST_DATA_DIR"]
