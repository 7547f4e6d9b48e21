"""Shared fixtures: one local session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tributary.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="tributary-tests-")
    session = build_session(
        master="local[4]", app_name="tributary-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{root}/checkpoints",
               "spark.sql.warehouse.dir": f"{root}/warehouse",
               "spark.driver.extraJavaOptions": f"-Dderby.system.home={root}/derby"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tributary-case-")
