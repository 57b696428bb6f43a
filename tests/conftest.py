import os

import pytest

from tunevault.session import create_session


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[8]", shuffle_partitions=8, app="tunevault-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
