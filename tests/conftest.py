"""Shared Spark session and test data fixtures."""

import os
from functools import partial

import pytest

from halfstar.schema import MOVIES_SCHEMA, RATINGS_SCHEMA
from halfstar.session import build_session, create_local_dataframe
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import Tables
from tests.odd_tables import generate_edge_case_rows, write_tables, write_text_files

pytest.register_assert_rewrite("tests.comparison")

SPARK_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a large UTC offset to expose any feature that depends on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Set a Spark config for the current test. Teardown unsets the key, so use only keys that are otherwise unset."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def broadcast_limit(setting):
    return partial(setting, "spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def no_broadcasts(broadcast_limit):
    """Disable automatic broadcast joins to simulate production-scale tables."""
    broadcast_limit("-1")


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(sample_tables):
    return os.path.join(sample_tables, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def raw_dir(tmp_path_factory):
    """Write the raw input lines of the edge-case tables as text files."""
    return write_text_files(tmp_path_factory.mktemp("raw"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def stored(spark, data_dir):
    return Tables(spark, data_dir)


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def ratings_of(spark):
    """Build a ratings DataFrame from ``(user_id, movie_id, rating)`` or ``(user_id, movie_id, rating, ts)`` tuples."""
    return lambda rows: create_local_dataframe(
        spark, [(*row, 10**9)[:4] for row in rows], RATINGS_SCHEMA
    )


@pytest.fixture
def movies_of(spark):
    return lambda rows: create_local_dataframe(spark, rows, MOVIES_SCHEMA)
