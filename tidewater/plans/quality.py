"""Ingest accounting across all five landed topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import atm, pricing, sensors
from tidewater.operators.lateness import lateness_bounds
from tidewater.plans.sinks import run_folder, sink_path, write_table
from tidewater.sources.feeds import (
    ATM_FEED, DRIVER_FEED, RIDER_FEED, SENSOR_FEED, TRAFFIC_FEED, read_feed,
)

_PARSERS = (
    (ATM_FEED, atm.parse_transactions),
    (RIDER_FEED, pricing.parse_riders),
    (DRIVER_FEED, pricing.parse_drivers),
    (TRAFFIC_FEED, pricing.parse_traffic),
    (SENSOR_FEED, sensors.parse_readings),
)


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(feed, msg_seq, outcome)``: ``accepted`` or the reject reason of each message."""
    parts = [
        parse(read_feed(spark, tables_dir, name)).select(
            F.lit(name).alias("feed"), "msg_seq", F.coalesce("reason", F.lit("accepted")).alias("outcome")
        )
        for name, parse in _PARSERS
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_ingest_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and outcome, the number of distinct messages.

    Copies are dropped by (feed, msg_seq) - an even shuffle - and the counts
    are then aggregated partially per task.
    """
    distinct = outcomes(spark, tables_dir).dropDuplicates(["feed", "msg_seq"])
    return distinct.groupBy("feed", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def feed_lateness_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, how long its live job must wait to keep 90%, 99%, 99.9% or all messages.

    Only messages that reach the job's event-time step count.
    """
    ts_ms = F.col("ts_ms")
    steps = {
        ATM_FEED: (atm.large_transactions, ts_ms),
        RIDER_FEED: (pricing.usable_riders, ts_ms),
        DRIVER_FEED: (pricing.available_drivers, ts_ms),
        TRAFFIC_FEED: (pricing.usable_traffic, ts_ms),
        SENSOR_FEED: (sensors.quality_filter, F.unix_millis("event_time")),
    }
    folder = run_folder(spark, "feed_lateness_bounds")
    found = []
    for name, parse in _PARSERS:
        reaching, event_ms = steps[name]
        parsed = parse(read_feed(spark, tables_dir, name)).where("reason is null")
        messages = write_table(
            reaching(parsed).select("msg_seq", "arrival_ts", event_ms.alias("event_ms")).where("event_ms is not null"),
            sink_path(folder, name),
        )
        found.append(lateness_bounds(messages).select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, found)
