import os
from pathlib import Path

import pytest

from ledgerloom.operators.hot_keys import MIN_HOT_ROWS_SETTING
from ledgerloom.storage.warehouse import Warehouse
from tests import awkward
from tests.support import start_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("catalog"))


@pytest.fixture(scope="session")
def skewed_spark(spark):
    """Return a session that treats the larger holders as hot keys, even in tiny tables."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "0")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), private=True)
