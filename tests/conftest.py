import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _build_session(**kw):
    from profitlens.session import build_session
    return build_session(**kw)


@pytest.fixture(scope="session")
def spark():
    s = _build_session(master="local[4]", app_name="profitlens-tests", shuffle_partitions=4, conf={
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="profitlens-warehouse-", dir="/tmp")})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="profitlens-tests-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/odd"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="profitlens-test-run-", dir="/tmp")
