"""Ride pricing: ingest of rider, driver and traffic messages, the rider-driver
interval join, per-zone window roll-ups and the surge price.

Pricing per zone and 10-second window of pair time:

    price = base * (demand / max(supply, 1)) * night_factor * traffic_factor

rounded to cents half-up.  ``demand`` and ``supply`` are the number of matched
pairs (so always equal) or, in the distinct variant, distinct matched riders
and drivers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import jsonfields as J
from tidewater.functions.plan import computed_once
from tidewater.functions.timecols import (
    bucket_of, millis_of_day, offset_in_window, shifted_ms, to_timestamp_ms, window_end_ms, window_start_ms,
)
from tidewater.sources.feeds import one_per_message

TOLERANCE_MS = 10_000
WINDOW_MS = 10_000
BASE_PRICE = 10.0
NIGHT_FACTOR = 1.5
NIGHT_AFTER_MS = 22 * 3_600_000   # strictly after 22:00:00.000
NIGHT_BEFORE_MS = 6 * 3_600_000   # strictly before 06:00:00.000

RIDER_COLUMNS = ("msg_seq", "arrival_ts", "rider_id", "location", "destination", "ts_ms")
DRIVER_COLUMNS = ("msg_seq", "arrival_ts", "driver_id", "location", "is_available", "ts_ms")
TRAFFIC_COLUMNS = ("msg_seq", "arrival_ts", "location", "congestion_level", "ts_ms")


# ---------------------------------------------------------------- ingest ---

def _message_fields(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Parse each message once into its object, then each key's value and JSON type."""
    J.allow_duplicate_keys(feed)
    objects = feed.select("msg_seq", "arrival_ts", "value", J.json_object(F.col("value")).alias("_obj"))
    values = objects.select(
        "msg_seq", "arrival_ts", "value", "_obj", *[J.field(F.col("_obj"), k).alias(f"_v_{k}") for k in keys]
    )
    return values.select("*", *[J.kind_of(F.col(f"_v_{k}")).alias(f"_k_{k}") for k in keys])


def _f(key: str) -> tuple[Column, Column]:
    return F.col(f"_v_{key}"), F.col(f"_k_{key}")


def _text(key: str) -> Column:
    return J.text_value(*_f(key), F.col("value"), key)


def _reason(bad_field: Column, ts_ms: Column, bad_level: Column | None = None) -> Column:
    """First failing rule: not_json, bad_field, bad_timestamp, bad_level."""
    reason = (
        F.when(F.col("_obj").isNull(), F.lit("not_json"))
        .when(bad_field, F.lit("bad_field"))
        .when(ts_ms.isNull(), F.lit("bad_timestamp"))
    )
    if bad_level is not None:
        reason = reason.when(bad_level, F.lit("bad_level"))
    return reason.alias("reason")


def parse_riders(feed: DataFrame) -> DataFrame:
    """Rider requests with ``reason`` (null when accepted)."""
    staged = _message_fields(feed, ["riderId", "location", "destination", "timestamp"])
    ts_ms = J.integer_value(*_f("timestamp"), "bigint", 0)
    bad = J.text_is_bad(*_f("riderId")) | J.text_is_bad(*_f("location")) | J.text_is_bad(*_f("destination"))
    return computed_once(staged.select(
        "msg_seq", "arrival_ts", "value",
        _text("riderId").alias("rider_id"),
        _text("location").alias("location"),
        _text("destination").alias("destination"),
        ts_ms.alias("ts_ms"),
        _reason(bad, ts_ms),
    ))


def parse_drivers(feed: DataFrame) -> DataFrame:
    """Driver statuses with ``reason``; availability never rejects."""
    staged = _message_fields(feed, ["driverId", "location", "isAvailable", "timestamp"])
    ts_ms = J.integer_value(*_f("timestamp"), "bigint", 0)
    bad = J.text_is_bad(*_f("driverId")) | J.text_is_bad(*_f("location"))
    return computed_once(staged.select(
        "msg_seq", "arrival_ts", "value",
        _text("driverId").alias("driver_id"),
        _text("location").alias("location"),
        J.flag_value(*_f("isAvailable")).alias("is_available"),
        ts_ms.alias("ts_ms"),
        _reason(bad, ts_ms),
    ))


def parse_traffic(feed: DataFrame) -> DataFrame:
    """Congestion reports with ``reason``; the level defaults to 1 and has no range check."""
    staged = _message_fields(feed, ["location", "congestionLevel", "timestamp"])
    ts_ms = J.integer_value(*_f("timestamp"), "bigint", 0)
    level = J.integer_value(*_f("congestionLevel"), "int", 1)
    return computed_once(staged.select(
        "msg_seq", "arrival_ts", "value",
        _text("location").alias("location"),
        level.alias("congestion_level"),
        ts_ms.alias("ts_ms"),
        _reason(J.text_is_bad(*_f("location")), ts_ms, level.isNull()),
    ))


def accepted(parsed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        F.lit(kind).alias("kind"), "msg_seq", "value", "reason"
    )


def usable_riders(riders: DataFrame) -> DataFrame:
    """Requests with a location."""
    return riders.filter(F.col("location").isNotNull())


def available_drivers(drivers: DataFrame) -> DataFrame:
    """Available drivers with a location; a later unavailable status retracts nothing."""
    return drivers.filter(F.col("location").isNotNull() & F.col("is_available"))


def usable_traffic(traffic: DataFrame) -> DataFrame:
    return traffic.filter(F.col("location").isNotNull())


# ------------------------------------------------------------ interval join ---

def interval_join(riders: DataFrame, drivers: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Every rider with every driver of the same location whose time is within
    ``[rider - tolerance, rider + tolerance]`` (both bounds inclusive).

    The range is turned into an equi-join on ``(location, time bucket)`` with
    buckets as wide as the tolerance: each driver is copied to its own and the
    two neighbouring buckets, each rider sits in one, so each pair meets once
    and a hot zone is spread over its time buckets.  Landing copies are dropped
    by message first; the join then shuffles both sides itself, so Spark can
    split a bucket that is still too large.
    """
    width = max(int(tolerance_ms), 1)
    keys = ["location", "bucket"]
    r = one_per_message(usable_riders(riders).select("msg_seq", "location", "rider_id", "ts_ms")).select(
        F.col("msg_seq").alias("rider_msg_seq"), "location", "rider_id", F.col("ts_ms").alias("rider_ts_ms"),
        bucket_of(F.col("ts_ms"), width).alias("bucket"),
    )
    d = one_per_message(available_drivers(drivers).select("msg_seq", "location", "driver_id", "ts_ms")).select(
        F.col("msg_seq").alias("driver_msg_seq"), "location", "driver_id", F.col("ts_ms").alias("driver_ts_ms"),
        F.explode(F.array(*[bucket_of(F.col("ts_ms"), width) + k for k in (-1, 0, 1)])).alias("bucket"),
    )
    pairs = r.join(d, keys, "inner").where(F.abs(F.col("driver_ts_ms") - F.col("rider_ts_ms")) <= tolerance_ms)
    return pairs.select(
        "rider_msg_seq", "driver_msg_seq", "location", "rider_id", "driver_id", "rider_ts_ms", "driver_ts_ms",
        F.greatest("rider_ts_ms", "driver_ts_ms").alias("pair_ts_ms"),
    )


# ---------------------------------------------------------------- roll-ups ---

def _window_keyed(pairs: DataFrame, window_ms: int) -> DataFrame:
    return pairs.withColumn("window_start_ms", window_start_ms(F.col("pair_ts_ms"), window_ms))


def _window_columns(window_ms: int) -> list[Column]:
    return [
        "location",
        to_timestamp_ms(F.col("window_start_ms")).alias("window_start"),
        to_timestamp_ms(shifted_ms(F.col("window_start_ms"), window_ms)).alias("window_end"),
    ]


def window_rollup(pairs: DataFrame, window_ms: int = WINDOW_MS, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Per location and tumbling window of pair time: the span of pair times
    (earliest minus the tolerance, latest) and demand = supply = number of pairs.

    Pairs feed a partial aggregate in the join's own stage, so only one small
    row per (location, window, task) is shuffled.
    """
    agg = _window_keyed(pairs, window_ms).groupBy("location", "window_start_ms").agg(
        shifted_ms(F.min("pair_ts_ms"), -tolerance_ms).alias("span_start_ms"),
        F.max("pair_ts_ms").alias("span_end_ms"),
        F.count(F.lit(1)).alias("pairs"),
    )
    return agg.select(
        *_window_columns(window_ms), "span_start_ms", "span_end_ms",
        F.col("pairs").alias("demand"), F.col("pairs").alias("supply"), "window_start_ms",
    )


def _messages(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Usable riders (side 0) and drivers (side 1), one row per message."""
    r = usable_riders(riders).select(F.lit(0).alias("side"), "msg_seq", "location", "ts_ms", F.col("rider_id").alias("party"))
    d = available_drivers(drivers).select(
        F.lit(1).alias("side"), "msg_seq", "location", "ts_ms", F.col("driver_id").alias("party")
    )
    return r.unionByName(d).dropDuplicates(["side", "msg_seq"])


def matched_times(messages: DataFrame, window_ms: int = WINDOW_MS, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """What the messages of each distinct time find on the other side.

    Messages are first counted per (location, time), so a surge costs no more rows
    than it has milliseconds, and pairs are never produced.  A time then gives two rows: one
    where its messages come into reach, and an ``ending`` one ``tolerance_ms`` later, where
    they leave it.  Running sums over a window's rows in order of time tell how many riders and
    drivers are in reach at each row; messages ``carried`` over from the window before are in
    reach from its start.  The cost per row doesn't depend on how many messages are in reach.

    ``rider_reach`` and ``driver_reach`` count the riders and drivers within the tolerance: at
    or before ``ts_ms``, or after it in ending rows.  ``rider_next`` and ``driver_next`` count those of
    them in the window after that of ``ts_ms``.  Windows must be at least as wide as the tolerance.
    """
    if window_ms < tolerance_ms:
        raise ValueError("windows narrower than the tolerance are not supported")
    counted = messages.groupBy("location", "ts_ms").agg(
        F.count_if(F.col("side") == 0).alias("riders"), F.count_if(F.col("side") == 1).alias("drivers")
    )
    inside = offset_in_window(F.col("ts_ms"), window_ms)
    last = inside + F.lit(tolerance_ms)
    carried = last >= window_ms
    row = [F.lit(False).alias("ending"), F.lit(False).alias("carried"), inside.alias("at")]
    ending_row = [F.lit(True).alias("ending"), carried.alias("carried"), F.when(carried, last - window_ms).otherwise(last).alias("at")]
    placed = counted.select("*", F.inline(F.array(F.struct(*row), F.struct(*ending_row)))).withColumn(
        "bucket", bucket_of(F.col("ts_ms"), window_ms) + F.col("carried").cast("bigint")
    )
    in_order = Window.partitionBy("location", "bucket").orderBy("at", "ending")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def reach(count: str) -> Column:
        change = F.when(F.col("ending"), -F.col(count)).otherwise(F.col(count))
        return F.sum(F.when(F.col("carried"), F.col(count)).otherwise(0)).over(whole) + F.sum(change).over(so_far)

    def following(count: str) -> Column:
        come = F.sum(F.when(F.col("ending"), 0).otherwise(F.col(count))).over(so_far)
        return F.when(F.col("carried"), come).otherwise(0)

    return placed.select(
        "location", "ts_ms", "riders", "drivers", "ending",
        reach("riders").alias("rider_reach"), reach("drivers").alias("driver_reach"),
        following("riders").alias("rider_next"), following("drivers").alias("driver_next"),
    )


# A pair's time is that of its later message, so each pair is credited once, at that message:
# to a rider with the drivers at or before it, to a driver with the riders strictly before it.
RIDER_CREDIT = "driver_reach"
DRIVER_CREDIT = "(rider_reach - riders)"


def _matches(times: DataFrame) -> DataFrame:
    """Per location and time, for riders and drivers: the ``credit`` of each message, and whether it has a
    pair in the window that holds it (``in_own``) and in the window after that (``in_next``)."""
    found = {}
    for name, other, credit in (("rider", "driver", RIDER_CREDIT), ("driver", "rider", DRIVER_CREDIT)):
        following = F.col(f"{other}_next")
        found[name] = F.struct(
            F.max(F.when(~F.col("ending"), F.expr(credit))).alias("credit"),
            F.bool_or(F.col(f"{other}_reach") > following).alias("in_own"),
            F.bool_or(following > 0).alias("in_next"),
        )
    return times.groupBy("location", "ts_ms").agg(
        F.max("riders").alias("riders"), *[columns.alias(name) for name, columns in found.items()]
    )


def _pair_columns(tolerance_ms: int) -> list[Column]:
    credited = F.when(F.col("credit") > 0, F.col("ts_ms"))
    return [
        shifted_ms(F.min(credited), -tolerance_ms).alias("span_start_ms"),
        F.max(credited).alias("span_end_ms"),
        F.sum("credit").cast("bigint").alias("pairs"),
    ]


def counted_rollup(
    riders: DataFrame, drivers: DataFrame, window_ms: int = WINDOW_MS, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """The same rows as ``window_rollup(interval_join(riders, drivers))``
    without producing the pairs."""
    return rollup_of_messages(_messages(riders, drivers), window_ms, tolerance_ms)


def rollup_of_messages(messages: DataFrame, window_ms: int = WINDOW_MS, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """``counted_rollup`` of riders (``side`` 0) and drivers (1) in one table, each message once."""
    times = matched_times(messages, window_ms, tolerance_ms).where("NOT ending").select(
        "location", "ts_ms", window_start_ms(F.col("ts_ms"), window_ms).alias("window_start_ms"),
        F.expr(f"riders * {RIDER_CREDIT} + drivers * {DRIVER_CREDIT}").alias("credit"),
    )
    agg = times.where("credit > 0").groupBy("location", "window_start_ms").agg(*_pair_columns(tolerance_ms))
    return agg.select(
        *_window_columns(window_ms), "span_start_ms", "span_end_ms",
        F.col("pairs").alias("demand"), F.col("pairs").alias("supply"), "window_start_ms",
    )


def distinct_rollup(
    riders: DataFrame, drivers: DataFrame, window_ms: int = WINDOW_MS, tolerance_ms: int = TOLERANCE_MS,
    approximate: bool = False, relative_error: float = 0.01,
) -> DataFrame:
    """Per location and window: distinct matched riders (demand) and drivers (supply).

    Which windows a message has pairs in follows from the times on the other
    side, so the pairs are never produced.  ``approximate=True`` counts with
    HyperLogLog++ sketches, which keep a hot zone's window to a fixed-size state.
    A window's rows are brought together first, so that there is one sketch per
    window and not one per window and task.
    """
    messages = _messages(riders, drivers)
    found = F.when(F.col("side") == 0, F.col("rider")).otherwise(F.col("driver"))
    own, following = window_start_ms(F.col("ts_ms"), window_ms), window_end_ms(F.col("ts_ms"), window_ms)
    matched = messages.join(_matches(matched_times(messages, window_ms, tolerance_ms)), ["location", "ts_ms"]).select(
        "location", "ts_ms", "side", "party", found.alias("found")
    )
    placed = matched.select(
        "location", "ts_ms", "side", "party",
        F.inline(F.filter(
            F.array(
                F.struct(own.alias("window_start_ms"), F.col("found.credit").alias("credit"), F.col("found.in_own").alias("matched")),
                F.struct(following.alias("window_start_ms"), F.lit(0).cast("bigint").alias("credit"), F.col("found.in_next").alias("matched")),
            ),
            lambda w: w["matched"],
        )),
    )
    window = ["location", "window_start_ms"]
    if approximate:
        demand, supply = (F.approx_count_distinct(F.when(F.col("side") == side, F.col("party")), relative_error) for side in (0, 1))
        agg = placed.repartition(*window).groupBy(*window).agg(
            demand.alias("demand"), supply.alias("supply"), *_pair_columns(tolerance_ms)
        )
    else:
        parties = placed.groupBy(*window, "side", "party").agg(*_pair_columns(tolerance_ms))
        demand, supply = (F.count_if((F.col("side") == side) & F.col("party").isNotNull()) for side in (0, 1))
        agg = parties.groupBy(*window).agg(
            demand.alias("demand"), supply.alias("supply"), F.min("span_start_ms").alias("span_start_ms"),
            F.max("span_end_ms").alias("span_end_ms"), F.sum("pairs").alias("pairs"),
        )
    return agg.select(*_window_columns(window_ms), "span_start_ms", "span_end_ms", "demand", "supply", "pairs",
                      "window_start_ms")


def unmet_demand(
    riders: DataFrame, drivers: DataFrame, window_ms: int = WINDOW_MS, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Per location and window of the requests' own time: requests, and those without any driver in reach."""
    times = _matches(matched_times(_messages(riders, drivers), window_ms, tolerance_ms)).where("riders > 0")
    start = window_start_ms(F.col("ts_ms"), window_ms)
    bounds = [to_timestamp_ms(start), to_timestamp_ms(shifted_ms(start, window_ms))]
    known = bounds[0].isNotNull() & bounds[1].isNotNull()
    return (
        times.select(
            "location", F.when(known, bounds[0]).alias("window_start"), F.when(known, bounds[1]).alias("window_end"),
            "riders", F.when(F.col("rider.in_own") | F.col("rider.in_next"), F.lit(0)).otherwise(F.col("riders")).alias("alone"),
        )
        .groupBy("location", "window_start", "window_end")
        .agg(F.sum("riders").alias("requests"), F.sum("alone").alias("unmatched"))
    )


# ----------------------------------------------------------------- traffic ---

def traffic_latest(traffic: DataFrame) -> DataFrame:
    """Per location, the report that arrived last (``arrival_ts``, then ``msg_seq``),
    whatever its event time.  Reports never expire."""
    latest = usable_traffic(traffic).groupBy("location").agg(
        F.max_by(F.struct("congestion_level", "ts_ms", "msg_seq"), F.struct("arrival_ts", "msg_seq")).alias("r")
    )
    return latest.select("location", "r.congestion_level", "r.ts_ms", "r.msg_seq")


def congestion_asof(windows: DataFrame, traffic: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``congestion_level``: the location's report with the greatest ``ts_ms``
    strictly before the window's end, ties to the later arrival; null if none.

    Reports are first reduced to the best one per (location, window bucket),
    because a report in bucket ``k`` is before the end of every window ``>= k``.
    The as-of lookup is then a running ``last`` over one row per bucket and
    window of a location, ordered by bucket with reports first - no join
    against the full report history.
    """
    best = (
        usable_traffic(traffic)
        .withColumn("bucket", bucket_of(F.col("ts_ms"), window_ms))
        .groupBy("location", "bucket")
        .agg(F.max_by("congestion_level", F.struct("ts_ms", "arrival_ts", "msg_seq")).alias("_level"))
        .withColumn("_is_window", F.lit(False))
    )
    keyed = windows.withColumn("bucket", bucket_of(F.col("window_start_ms"), window_ms)).withColumn(
        "_is_window", F.lit(True)
    )
    merged = keyed.unionByName(best, allowMissingColumns=True)
    upto = Window.partitionBy("location").orderBy("bucket", "_is_window").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        merged.withColumn("congestion_level", F.last("_level", ignorenulls=True).over(upto))
        .filter(F.col("_is_window"))
        .drop("_level", "_is_window", "bucket")
    )


def congestion_latest(windows: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add ``congestion_level`` from each location's last-arrived report.

    The lookup table has one row per location, so Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    latest = traffic_latest(traffic).select("location", "congestion_level")
    return windows.join(latest, "location", "left")


# ------------------------------------------------------------------ price ---

def traffic_factor(level: Column) -> Column:
    """``1.0 + (level - 1) * 0.2``, unclamped; 1.0 without a report."""
    return F.when(level.isNull(), F.lit(1.0)).otherwise(F.lit(1.0) + (level.cast("bigint") - 1) * F.lit(0.2))


def night_factor(end_ms: Column) -> Column:
    """1.5 strictly after 22:00:00.000 or strictly before 06:00:00.000 UTC, else 1.0."""
    tod = millis_of_day(end_ms)
    return F.when((tod > NIGHT_AFTER_MS) | (tod < NIGHT_BEFORE_MS), F.lit(NIGHT_FACTOR)).otherwise(F.lit(1.0))


def surge_price(demand: Column, supply: Column, night: Column, traffic: Column, base: float = BASE_PRICE) -> Column:
    """``base * (demand / max(supply, 1)) * night * traffic`` rounded to cents, halves up."""
    raw = F.lit(base) * (demand / F.greatest(supply, F.lit(1))) * night * traffic
    return F.floor(raw * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def price_message(location: Column, price: Column, demand: Column, supply: Column) -> Column:
    """``{"location":"<l>","price":<p:2>,"demand":<n>,"supply":<n>}``."""
    return F.concat(
        F.lit('{"location":"'), location, F.lit('","price":'), F.format_string("%.2f", price),
        F.lit(',"demand":'), demand.cast("string"), F.lit(',"supply":'), supply.cast("string"), F.lit("}"),
    )


PRICE_COLUMNS = (
    "location", "window_start", "window_end", "demand", "supply", "congestion_level",
    "traffic_factor", "night_factor", "price", "message",
)


def price_windows(windows_with_level: DataFrame, window_ms: int = WINDOW_MS, base: float = BASE_PRICE) -> DataFrame:
    """Price each (location, window) row that carries ``congestion_level``."""
    end_ms = shifted_ms(F.col("window_start_ms"), window_ms)
    priced = (
        windows_with_level.withColumn("traffic_factor", traffic_factor(F.col("congestion_level")))
        .withColumn("night_factor", night_factor(end_ms))
        .withColumn(
            "price", surge_price(F.col("demand"), F.col("supply"), F.col("night_factor"), F.col("traffic_factor"), base)
        )
        .withColumn("message", price_message(F.col("location"), F.col("price"), F.col("demand"), F.col("supply")))
    )
    return priced.select(*PRICE_COLUMNS)


def ingest(parse, feed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Accepted messages of one feed, one row per message."""
    return one_per_message(accepted(parse(feed), columns))
