import os
import tempfile

import pytest

from linkharvest.session import checkpoint_root, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="linkharvest-tests")
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)  # the configured shared folder, or a local one when unset
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="lh-case-")
