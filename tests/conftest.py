"""Shared fixtures: a local Spark session and small retail test datasets."""

import pytest

from tests import odd_shop
from tests.helpers import append_raw_file
from tillhouse.operators.timelines import SLICE_ROWS_SETTING
from tillhouse.session import build_session
from tillhouse.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Return a session that treats almost all keys as skewed, disables auto-broadcast and uses a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def odd_rows():
    return odd_shop.generate_raw_tables(seed=1)


@pytest.fixture(scope="session")
def odd_data(spark, odd_rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_rows.items():
        append_raw_file(data_dir, table, rows[::2])
        append_raw_file(data_dir, table, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in RAW_SCHEMAS:
        append_raw_file(data_dir, table, [])
    return str(data_dir)
