"""Sensor telemetry: ingest of CSV readings, the quality filter, per-device
window smoothing and the checksummed output messages.

A reading is ``ts_raw,epoch,mote_id,temperature,humidity,light,voltage``.
Event time is ``ts_raw`` read as seconds below 10^12 and as milliseconds
otherwise.  The job keeps readings whose temperature and voltage are present
and below 50 and 2.8, then smooths temperature per device and 30-second
window by halving towards each new reading in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import numbers, text
from tidewater.functions.plan import computed_once
from tidewater.functions.timecols import shifted_ms, to_timestamp_ms, window_end_ms, window_start_ms
from tidewater.operators.lateness import with_max_before
from tidewater.sources.feeds import one_per_message, one_per_message_within

MEASURES = ("temperature", "humidity", "light", "voltage")
READING_COLUMNS = ("msg_seq", "arrival_ts", "ts_raw", "epoch", "mote_id", *MEASURES, "event_time")
WINDOW_MS = 30_000
MAX_TEMPERATURE = 50.0
MAX_VOLTAGE = 2.8
LATENESS_MS = 1_000
SECONDS_BELOW = 10**12
NOT_READINGS = ("header", "too_few_fields")  # lines to skip; other rejects are bad readings


# ---------------------------------------------------------------- ingest ---

def event_ms(ts_raw: Column) -> Column:
    """Event time in epoch ms: seconds when below 10^12, else milliseconds."""
    return F.when(ts_raw < SECONDS_BELOW, F.try_multiply(ts_raw, F.lit(1000).cast("bigint"))).otherwise(ts_raw)


def parse_readings(feed: DataFrame) -> DataFrame:
    """Parse every message; ``reason`` is null for readings.

    Reasons, first that applies: ``header`` (starts with ``timestamp``),
    ``too_few_fields`` (under three once trailing empty fields are dropped),
    ``bad_integer`` (``ts_raw``, ``epoch`` or ``mote_id`` not sign and digits
    in range, untrimmed), ``bad_measure`` (a present measure that is not a
    number, ``NaN`` or ``Infinity``; surrounding spaces allowed).
    """
    split = feed.select(
        "msg_seq", "arrival_ts", "value", F.split(F.rtrim("value", F.lit(",")), ",", -1).alias("_fields")
    )
    fields = F.col("_fields")
    n = F.coalesce(F.size(fields), F.lit(0))
    ts_raw = numbers.parse_integer(F.get(fields, 0), "bigint")
    epoch = numbers.parse_integer(F.get(fields, 1), "int")
    mote = numbers.parse_integer(F.get(fields, 2), "int")
    raw = [F.get(fields, 3 + i) for i in range(4)]
    measures = [
        F.when(r.isNull() | (r == ""), F.lit(None).cast("double")).otherwise(
            numbers.parse_double(numbers.strip_control(r), numbers.DECIMAL_OR_SPECIAL)
        )
        for r in raw
    ]
    bad_measure = F.lit(False)
    for r, m in zip(raw, measures):
        bad_measure = bad_measure | (r.isNotNull() & (r != "") & m.isNull())
    reason = (
        F.when(F.col("value").startswith("timestamp"), F.lit("header"))
        .when(n < 3, F.lit("too_few_fields"))
        .when(ts_raw.isNull() | epoch.isNull() | mote.isNull(), F.lit("bad_integer"))
        .when(bad_measure, F.lit("bad_measure"))
    )
    parsed = split.select(
        "msg_seq", "arrival_ts", "value",
        ts_raw.alias("ts_raw"), epoch.alias("epoch"), mote.alias("mote_id"),
        *[m.alias(name) for m, name in zip(measures, MEASURES)],
        reason.alias("reason"),
    )
    return computed_once(parsed.withColumn("event_time", to_timestamp_ms(event_ms(F.col("ts_raw")))))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*READING_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("msg_seq", "value", "reason")


# --------------------------------------------------------------- quality ---

def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def quality_reason(
    temperature: Column, voltage: Column, max_temperature: float = MAX_TEMPERATURE, max_voltage: float = MAX_VOLTAGE
) -> Column:
    """Why a reading fails the quality limits (null when it passes)."""
    return (
        F.when(_missing(temperature), F.lit("temperature_missing"))
        .when(temperature >= max_temperature, F.lit("temperature_high"))
        .when(_missing(voltage), F.lit("voltage_missing"))
        .when(voltage >= max_voltage, F.lit("voltage_high"))
    )


def with_quality(readings: DataFrame, **limits: float) -> DataFrame:
    return readings.withColumn("reason", quality_reason(F.col("temperature"), F.col("voltage"), **limits))


def quality_filter(readings: DataFrame, **limits: float) -> DataFrame:
    """Readings with temperature and voltage present, not NaN, and below the limits."""
    return with_quality(readings, **limits).filter(F.col("reason").isNull()).drop("reason")


def quality_rejects(readings: DataFrame, **limits: float) -> DataFrame:
    """Readings the quality filter discards, with the first failing reason."""
    return with_quality(readings, **limits).filter(F.col("reason").isNotNull())


QUALITY_REASONS = ("temperature_missing", "temperature_high", "voltage_missing", "voltage_high")


def device_quality(readings: DataFrame, **limits: float) -> DataFrame:
    """Per device: readings, kept, and one count per quality reason.

    Copies are dropped by ``msg_seq`` (an even shuffle), then the counts are
    partially aggregated per task, so a device with a large share of all
    readings never lands whole in one task.
    """
    with_reason = one_per_message(with_quality(readings.select("msg_seq", "mote_id", "temperature", "voltage"), **limits))
    return with_reason.groupBy("mote_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("kept"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in QUALITY_REASONS],
    )


# ------------------------------------------------------------- smoothing ---

def _keyed(readings: DataFrame, window_ms: int) -> DataFrame:
    return readings.withColumn(
        "window_start_ms", window_start_ms(F.unix_millis(F.col("event_time")), window_ms)
    ).filter(F.col("window_start_ms").isNotNull())


def fold_temperature(ordered: Column, noise: bool = False) -> Column:
    """Start at the first temperature; each later ``x`` gives ``(t + x) / 2``,
    plus ``(0.5 * (t + 1)) % 5`` with ``noise`` (``t`` taken before the step,
    ``%`` keeping the dividend's sign)."""

    def step(acc: Column, x: Column) -> Column:
        smoothed = (acc + x.getField("temperature")) / F.lit(2.0)
        if noise:
            smoothed = smoothed + (F.lit(0.5) * (acc + F.lit(1.0))) % F.lit(5.0)
        return smoothed

    rest = F.slice(ordered, 2, F.size(ordered) - 1)
    return F.aggregate(rest, F.get(ordered, 0).getField("temperature"), step)


def window_fold(
    readings: DataFrame,
    window_ms: int = WINDOW_MS,
    noise: bool = False,
    order: tuple[str, ...] = ("arrival_ts", "msg_seq"),
    event_window: Column | None = None,
) -> DataFrame:
    """Per device and tumbling window of event time, the smoothed temperature.

    ``ts_raw`` and ``epoch`` are the first reading's; humidity, light and
    voltage are kept only for one-reading windows.  The fold is order
    dependent and cannot be combined from partial results, so each window
    collects just (order keys, temperature); a window is bounded by the
    device's rate times the window length.  Landing copies are equal in the
    collected fields and are removed by ``collect_set``; the first-row fields
    come from ``min_by``, which aggregates partially before the shuffle.  On a
    stream, ``event_window`` is the watermarked window that tells Spark when a
    result is final.
    """
    keys = ["mote_id", "window_start_ms", *([] if event_window is None else [event_window])]
    first = F.struct("ts_raw", "epoch", "humidity", "light", "voltage")
    agg = _keyed(readings, window_ms).groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.struct(*order, "temperature"))).alias("_ordered"),
        F.min_by(first, F.struct(*order)).alias("_first"),
    )
    n = F.size("_ordered")
    single = n == 1
    return agg.select(
        "mote_id",
        to_timestamp_ms(F.col("window_start_ms")).alias("window_start"),
        to_timestamp_ms(shifted_ms(F.col("window_start_ms"), window_ms)).alias("window_end"),
        F.col("_first.ts_raw").alias("ts_raw"),
        F.col("_first.epoch").alias("epoch"),
        fold_temperature(F.col("_ordered"), noise).alias("temperature"),
        *[F.when(single, F.col(f"_first.{m}")).alias(m) for m in ("humidity", "light", "voltage")],
        n.cast("bigint").alias("n_readings"),
    )


def window_mean(readings: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Arithmetic mean temperature per device and tumbling window."""
    keys = ["mote_id", "window_start_ms"]
    distinct = one_per_message_within(_keyed(readings, window_ms), keys)
    agg = distinct.groupBy(*keys).agg(
        F.avg("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("n_readings")
    )
    return agg.select(
        "mote_id",
        to_timestamp_ms(F.col("window_start_ms")).alias("window_start"),
        to_timestamp_ms(shifted_ms(F.col("window_start_ms"), window_ms)).alias("window_end"),
        "avg_temperature",
        "n_readings",
    )


# -------------------------------------------------------------- messages ---

def sensor_message(mote_id: Column, temperature: Column, ts_raw: Column) -> Column:
    """``{"moteId":<id>,"temp":<t:2>,"ts":<ts_raw>} | hash:<13 * sum of char codes>``.

    The temperature is rounded half-up on its exact double value.
    """
    body = F.concat(
        F.lit('{"moteId":'), mote_id.cast("string"), F.lit(',"temp":'), text.fixed_half_up(temperature, 2),
        F.lit(',"ts":'), ts_raw.cast("string"), F.lit("}"),
    )
    return text.with_checksum(body)


def assessment_messages(windows: DataFrame) -> DataFrame:
    return windows.select(
        "mote_id", "window_start", "ts_raw", "temperature",
        sensor_message(F.col("mote_id"), F.col("temperature"), F.col("ts_raw")).alias("message"),
    )


# -------------------------------------------------------------- lateness ---

def late_readings(kept: DataFrame, lateness_ms: int = LATENESS_MS, window_ms: int = WINDOW_MS) -> DataFrame:
    """Kept readings whose window ended at least ``lateness_ms`` before the
    greatest event time that arrived earlier."""
    staged = kept.select("msg_seq", "arrival_ts", "mote_id", "event_time").withColumn(
        "_event_ms", F.unix_millis("event_time")
    )
    seen = with_max_before(staged, "_event_ms", "_max_seen_ms")
    window_end = window_end_ms(F.col("_event_ms"), window_ms)
    late = seen.filter(window_end <= F.col("_max_seen_ms") - lateness_ms)
    return one_per_message(
        late.select(
            "msg_seq", "mote_id", "event_time",
            to_timestamp_ms(F.col("_max_seen_ms")).alias("max_seen"),
            (F.col("_max_seen_ms") - F.col("_event_ms")).alias("lag_ms"),
        )
    )
