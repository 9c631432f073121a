"""Shared fixtures: one local session per test run and the test-table folder."""

from __future__ import annotations

import os

import pytest

from plover.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("plover-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
