"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy of the tables with nulls and repeats).
"""

import os

import pytest

from deluge.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # a store of its own, so that no result of an earlier run is found
    store = str(tmp_path_factory.mktemp("store"))
    return build_session("local[4]", app="deluge-tests", shuffle_partitions=4, extra={"spark.checkpoint.dir": store})


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
