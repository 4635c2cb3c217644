from __future__ import annotations

import os

import pytest

from ticklake.session import SHARED_DIR_KEY, build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def odd_dir(tables_root) -> str:
    return os.path.join(tables_root, "odd")


@pytest.fixture(scope="session")
def small_dir(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="ticklake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set(SHARED_DIR_KEY, str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()
