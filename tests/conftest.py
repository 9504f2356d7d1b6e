import os
import tempfile

import pytest
from table_rows import duck_views

from coursetrail.session import build_session
from coursetrail.sources.warehouse import Warehouse


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="coursetrail-tests-")
    s = build_session("local[4]", "coursetrail-tests", 8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    s.sparkContext.setCheckpointDir(s.conf.get("spark.checkpoint.dir"))
    yield s


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="coursetrail-out-")


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def wh(spark, sf001):
    return Warehouse(spark, sf001)


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_views(sf001)
