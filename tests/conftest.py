import os

import pytest

from yieldlens.session import build_session


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="yieldlens-tests", shuffle_partitions=8)
    yield session
    session.stop()
