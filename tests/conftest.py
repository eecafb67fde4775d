import os
import tempfile

import pytest

from martlake import session

os.environ.setdefault("TZ", "UTC")


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = session.build("martlake-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="martlake-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def tables_root():
    return data_dir()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="martlake-test-")
