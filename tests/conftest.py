import os

import pytest

from curbside.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app="curbside-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return f"{data_dir}/sf0.001"
