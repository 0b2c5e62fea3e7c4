"""Sensor telemetry jobs over a tables folder holding ``sensor_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import sensors as S
from tidewater.plans.sinks import land_parsed, run_folder, sink_path, write_table
from tidewater.sources.feeds import SENSOR_FEED, one_per_message, read_feed


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_readings(read_feed(spark, tables_dir, SENSOR_FEED))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings; copies are dropped by each job where it shuffles."""
    return S.accepted(_parsed(spark, tables_dir))


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.quality_filter(_readings(spark, tables_dir))


def sensor_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with event time, one per message."""
    return one_per_message(_readings(spark, tables_dir))


def sensor_ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not readings: headers, short lines and bad numbers, written to a quarantine table."""
    rejects = one_per_message(S.rejected(_parsed(spark, tables_dir)))
    return write_table(rejects, sink_path(run_folder(spark, "sensor_ingest_rejects"), "quarantine"))


def sensor_quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a plausible temperature and voltage."""
    return one_per_message(_kept(spark, tables_dir))


def sensor_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings the quality filter discards, with the reason, written to a side table."""
    folder = run_folder(spark, "sensor_rejected")
    rejects = one_per_message(S.quality_rejects(_readings(spark, tables_dir)))
    return write_table(rejects, sink_path(folder, "rejected_readings"))


def sensor_device_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: readings, kept, and discards by quality reason."""
    return S.device_quality(_readings(spark, tables_dir))


def sensor_window_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed temperature per device and 30-second window, in arrival order."""
    return S.window_fold(_kept(spark, tables_dir))


def sensor_window_fold_reordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smoothing in event-time order, for devices whose readings arrive out of order."""
    return S.window_fold(_kept(spark, tables_dir), order=("event_time", "arrival_ts", "msg_seq"))


def sensor_window_fold_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smoothing with the job's deterministic noise term at each step."""
    return S.window_fold(_kept(spark, tables_dir), noise=True)


def sensor_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per device and 30-second window."""
    return S.window_mean(_kept(spark, tables_dir))


def sensor_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole sensor job: skip headers and short lines, quarantine bad numbers, smooth,
    and write checksummed messages to the sink."""
    folder = run_folder(spark, "sensor_assessment")
    readings, _ = land_parsed(_parsed(spark, tables_dir), sink_path(folder, "parsed"), skipped=S.NOT_READINGS)
    messages = S.assessment_messages(S.window_fold(S.quality_filter(readings)))
    return write_table(messages, sink_path(folder, "processed"))


def sensor_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept readings that a streaming run with a one-second bound ignores as late."""
    return S.late_readings(_kept(spark, tables_dir))
