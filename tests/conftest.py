import os

import pytest

from skyfence.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(8, app="skyfence-tests", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d
