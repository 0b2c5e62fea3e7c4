"""Landed message topics.

A landed topic is a table ``(msg_seq BIGINT, arrival_ts TIMESTAMP, value STRING)``
with one row per message offset.  A landing restart may have written some
rows twice; such copies are equal in every column, so a message is identified
by ``msg_seq`` alone and copies are dropped by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import read_table, spread_for_parsing

FEED_COLUMNS = ("msg_seq", "arrival_ts", "value")

ATM_FEED = "atm_feed"
RIDER_FEED = "rider_feed"
DRIVER_FEED = "driver_feed"
TRAFFIC_FEED = "traffic_feed"
SENSOR_FEED = "sensor_feed"
ALL_FEEDS = (ATM_FEED, RIDER_FEED, DRIVER_FEED, TRAFFIC_FEED, SENSOR_FEED)


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed topic, keeping only its three message columns."""
    return spread_for_parsing(read_table(spark, tables_dir, name).select(*FEED_COLUMNS))


def one_per_message(df: DataFrame) -> DataFrame:
    """Drop landing copies: keep one row per ``msg_seq``.

    The shuffle is on ``msg_seq``, which is spread evenly whatever the skew of
    the business keys.  Callers apply it after their narrowing filters so that
    only the rows they keep are shuffled.
    """
    return df.dropDuplicates(["msg_seq"])


def one_per_message_within(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop landing copies inside a hash partitioning on ``keys``.

    A following join, window or aggregate on ``keys`` then reuses that
    partitioning, so the rows are shuffled once.  Use it when ``keys`` are
    bounded in size (for example an entity and a time window); for a bare
    entity key prefer :func:`one_per_message`, whose shuffle is skew-free.
    """
    return df.repartition(*keys).dropDuplicates([*keys, "msg_seq"])
