import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Executor Python workers inherit the environment of the session's JVM.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from shopstream.session import build_session
    scratch = tempfile.mkdtemp(prefix="shopstream-tests-")
    session = build_session("local[*]", app_name="shopstream-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    from tests.compare import data_dir
    return data_dir("odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
