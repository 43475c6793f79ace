"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from rebuy.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    # Tests run in local mode, so a fresh temporary folder stands in for the shared folder.
    scratch = tempfile.mkdtemp(prefix="rebuy-tests-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "shared"))
    yield session
    session.stop()
