import os
from pathlib import Path

import pytest

from quayside.runtime import build_session, session_settings
from quayside.sources.store import Store
from tests import odd_tables
from tests.support import NO_BROADCAST_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample dataset with 4,000 passengers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small synthetic tables of edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.build(), [])
    )


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize over the sample tables (default config) and the edge-case tables (broadcast joins disabled)."""
    if request.param == "odd_dir":
        request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue(request.param)
