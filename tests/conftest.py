import os

import pytest

from faultlens.session import build_session
from tests.support import StreamHarness, connect_duckdb


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the session time zone. This one has a half-hour UTC offset and
    # switches to daylight saving time during the week covered by the test data.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def large_duck(large_data_dir):
    with connect_duckdb(large_data_dir) as connection:
        yield connection


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that creates a ``StreamHarness`` with the schema of the named input table."""
    return lambda table_name: StreamHarness(spark, tmp_path, table_name)
