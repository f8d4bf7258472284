"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from ratingflow.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="ratingflow-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratingflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = data_root()
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    return odd
