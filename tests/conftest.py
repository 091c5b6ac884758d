import os
from pathlib import Path

import pytest

from tests import messy
from tests.support import start_session, write_feeds


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample feeds at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("messy"), messy.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session with broadcast joins disabled and the hot-key threshold lowered to 20 rows."""
    session = spark.newSession()
    session.conf.set("spark.tillroll.smallTableBytes", "0")
    session.conf.set("spark.tillroll.hotKeyRows", "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
