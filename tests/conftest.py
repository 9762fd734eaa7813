"""Shared Spark session and folders for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from aquifer.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", "aquifer-tests", shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix="aquifer-tests-")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def folder(tmp_path):
    """A fresh folder for hand-built landed tables."""
    return str(tmp_path)
