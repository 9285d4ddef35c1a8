"""Shared fixtures: one local Spark session and a scratch folder per test."""

from __future__ import annotations

import tempfile

import pytest

from roadlens.session import ensure_state_folder, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    ensure_state_folder(session, tempfile.mkdtemp(prefix="roadlens-test-state-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="roadlens-test-")
