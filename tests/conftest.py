import os
import tempfile

import pytest

from parcelframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="parcelframe-test-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "ckpt")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="parcelframe-case-")
