"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest

from policyframe.operators.skew import MIN_HOT_ROWS_SETTING, SAMPLE_FRACTION_SETTING
from policyframe.session import build_session
from tests.building import (
    SCHEMAS,
    make_edge_case_tables,
    make_extreme_value_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            # The tables are tiny, so the JVM's optimizing compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering the hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(SAMPLE_FRACTION_SETTING, "1.0")
    session.conf.set(MIN_HOT_ROWS_SETTING, 2)
    return session


@pytest.fixture(scope="session")
def many_tasks(spark):
    """Return a session with 32 shuffle partitions and AQE disabled, so that partition skew is visible."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(), files=2
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("extreme"), make_extreme_value_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))
