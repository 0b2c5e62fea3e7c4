"""Shared fixtures: one local Spark session and the test tables folder.

Table-based tests read ``$TEST_DATA_DIR/sf0.001`` (the folder that holds
sf0.001, sf0.01 and sf0.1); they are skipped when the variable is unset.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidewater-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def tables_dir() -> str:
    root = _data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


B = 1_704_067_200_000  # 2024-01-01T00:00:00Z in epoch ms


def at(ms: int) -> dt.datetime:
    """A UTC timestamp ``ms`` milliseconds after B."""
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)


def feed(spark, values, start_ms: int = 0, step_ms: int = 1000):
    """A landed topic from message texts, one per second of arrival, msg_seq from 0."""
    rows = [(i, at(start_ms + i * step_ms), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_seq BIGINT, arrival_ts TIMESTAMP, value STRING")
