"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from limnos.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="limnos-test-")
    session = build_session(
        "local[4]",
        "limnos-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = f"{data_root()}/odd"
    return odd if os.path.isdir(odd) else f"{data_root()}/sf0.001"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
