import os

import pytest

from railpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "railpulse-tests",
                            {"spark.sql.shuffle.partitions": "8",
                             "spark.sql.autoBroadcastJoinThreshold": "10485760"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
