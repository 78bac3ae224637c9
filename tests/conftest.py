import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test tables", returncode=2)
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from trackweave.session import build_session

    spark = build_session("local[4]", app_name="trackweave-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
    })
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
            "spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trackweave-test-ckpt-"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="trackweave-test-")
