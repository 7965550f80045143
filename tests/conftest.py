import os
import tempfile

import pytest

from meteolake.session import local_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and 'odd')."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="meteolake-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meteolake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return data_root()


@pytest.fixture
def workdir():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="meteolake-test-")
