import os
import tempfile

import pytest

from strata.session import build_session


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


def data_folder(name: str) -> str:
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[2]", app_name="strata-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="strata-test-run-")
