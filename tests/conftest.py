"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os

import pytest

from ledgerline.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="ledgerline-tests", shuffle_partitions=4,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("0.01")


@pytest.fixture(scope="session")
def sf0001():
    return scale_dir("0.001")
