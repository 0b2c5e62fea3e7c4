"""Dispatch: each ride request gets a driver offer of its own, first come, first served.

Number a zone's offers by time.  A request can take those from ``low`` (the first that is
not too old) up to ``high`` (the first that is too late), and always takes the first free
one.  Free offers that it passes over are too old for all later requests as well, so all
that one request leaves to the next is a number: the first offer that is still free.  A
request turns that number ``x`` into ``min(max(x, low) + 1, high)``, and ``n`` requests of the same
time into ``min(max(x, low) + n, high)``.

Such steps, written ``min(max(x + add, least), most)``, join into one step of the same form.  So
the spans of ten seconds are joined into one step each, and these into one per hour.  A walk over
a zone's hours tells where each hour starts, that gives the start of each span, and then all
spans are dispatched at the same time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timecols import bucket_of, shifted_ms
from tidewater.operators.pricing import TOLERANCE_MS, available_drivers, usable_riders
from tidewater.operators.ranks import with_rank, with_total_before
from tidewater.sources.feeds import one_per_message

SPAN_MS = 10_000
SPANS_PER_HOUR = 360
STEP = "struct<add:bigint,least:bigint,most:bigint>"


def _joined(steps: Column) -> Column:
    """One step that does what ``steps`` do one after the other."""

    def then(a: Column, b: Column) -> Column:
        least = F.greatest(a["least"] + b["add"], b["least"])
        most = F.least(F.greatest(a["most"] + b["add"], b["least"]), b["most"])
        return F.struct((a["add"] + b["add"]).alias("add"), least.alias("least"), most.alias("most")).cast(STEP)

    rest = F.slice(steps, 2, F.size(steps))
    return F.aggregate(rest, F.get(steps, 0)["step"].cast(STEP), lambda a, s: then(a, s["step"]))


def _walked(start: Column) -> Column:
    """The row's ``steps``, each beside the first free offer before it (``free``)."""
    state = "struct<free:bigint,seen:array<bigint>>"

    def walk(so_far: Column, s: Column) -> Column:
        free = F.least(F.greatest(so_far["free"] + s["step"]["add"], s["step"]["least"]), s["step"]["most"])
        return F.struct(free.alias("free"), F.array_append(so_far["seen"], so_far["free"]).alias("seen")).cast(state)

    nothing = F.struct(start.alias("free"), F.array().cast("array<bigint>").alias("seen")).cast(state)
    return F.arrays_zip(F.col("steps"), F.aggregate("steps", nothing, walk, lambda so_far: so_far["seen"]).alias("free"))


def _gathered(rows: DataFrame, keys: list[str], *fields: Column) -> DataFrame:
    """Per ``keys`` the steps in order of their first field."""
    return rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("steps"))


def _starts(gathered: DataFrame, start: Column, name: str) -> DataFrame:
    """The first free offer at the start of each step (``start``), whose first field is called ``name``."""
    walked = gathered.select("location", F.explode(_walked(start)).alias("s"))
    return walked.select("location", F.col("s.steps.at").alias(name), F.col("s.free").alias("start"))


def _reach(requests: DataFrame, offers: DataFrame, tolerance_ms: int) -> tuple[DataFrame, DataFrame]:
    """Per zone and time: the range of offers that requests can take, and the number of the first offer."""
    wanted = requests.groupBy("location", "ts_ms").agg(F.count(F.lit(1)).alias("n"))
    given = offers.groupBy("location", "ts_ms").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    # at equal times, "low" marks come before the offers and "high" marks after them
    marks = [
        wanted.select("location", shifted_ms(F.col("ts_ms"), -tolerance_ms).alias("at"), F.lit(0).alias("kind"), "ts_ms", none.alias("held"), "n"),
        given.select("location", F.col("ts_ms").alias("at"), F.lit(1).alias("kind"), "ts_ms", F.col("n").alias("held"), "n"),
        wanted.select("location", shifted_ms(F.col("ts_ms"), tolerance_ms).alias("at"), F.lit(2).alias("kind"), "ts_ms", none.alias("held"), "n"),
    ]
    counted = with_total_before(
        reduce(DataFrame.unionByName, marks), ["location"], bucket_of(F.col("at"), SPAN_MS), ["at", "kind", "ts_ms"], "held", "before"
    ).checkpoint()
    reach = counted.where("kind <> 1").groupBy("location", "ts_ms").agg(
        F.max("n").alias("n"), F.min("before").alias("low"), F.max("before").alias("high")
    )
    return reach, counted.where("kind = 1").select("location", "ts_ms", F.col("before").alias("first"))


def _first_free(reach: DataFrame) -> DataFrame:
    """Per zone and request time: the first offer for its requests (``first``) and the end of their range (``high``)."""
    step = F.struct(F.col("n").alias("add"), (F.col("low") + F.col("n")).alias("least"), F.col("high").alias("most"))
    spans = _gathered(
        reach.withColumn("span", bucket_of(F.col("ts_ms"), SPAN_MS)), ["location", "span"], F.col("ts_ms").alias("at"), step.alias("step"), F.col("low")
    ).checkpoint()
    joined = _joined(F.col("steps")).alias("step")
    hours = _gathered(
        spans.withColumn("hour", bucket_of(F.col("span"), SPANS_PER_HOUR)), ["location", "hour"], F.col("span").alias("at"), joined
    ).checkpoint()
    zones = _gathered(hours, ["location"], F.col("hour").alias("at"), joined)
    of_hours = hours.join(_starts(zones, F.lit(0).cast("bigint"), "hour"), ["location", "hour"])
    started = spans.join(_starts(of_hours, F.col("start"), "span"), ["location", "span"])
    times = started.select("location", F.explode(_walked(F.col("start"))).alias("t"))
    return times.select(
        "location", F.col("t.steps.at").alias("ts_ms"), F.greatest("t.free", "t.steps.low").alias("first"),
        F.col("t.steps.step.most").alias("high"),
    )


def dispatch(riders: DataFrame, drivers: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """One row per ride request with the driver offer that it takes, if one is free.

    Requests of a zone are served by time, then message; each takes the earliest free offer within
    ``tolerance_ms`` of its own time.  No other assignment serves more requests.  A request or
    offer without a zone takes no part, nor does a driver who is not available.  A span of a
    zone costs one row per millisecond at most, however many requests it has.
    Steps that are read more than once are kept in the session's checkpoint folder.
    """
    zone_and_time = ["location", "ts_ms"]
    requests = one_per_message(usable_riders(riders).select("msg_seq", "location", "rider_id", "ts_ms"))
    offers = one_per_message(available_drivers(drivers).select("msg_seq", "location", "driver_id", "ts_ms"))
    requests, offers = (with_rank(rows, zone_and_time).checkpoint() for rows in (requests, offers))
    reach, firsts = _reach(requests, offers, tolerance_ms)
    place = F.col("first") + F.col("rank")
    # requests without an offer get places of their own below zero, which match nothing and spread evenly
    nowhere = -1 - F.abs(F.xxhash64("msg_seq") / 2).cast("bigint")
    placed = requests.join(_first_free(reach), zone_and_time).select(
        "location", F.when(place < F.col("high"), place).otherwise(nowhere).alias("place"),
        F.col("msg_seq").alias("rider_msg_seq"), "rider_id", F.col("ts_ms").alias("rider_ts_ms"),
    )
    numbered = offers.join(firsts, zone_and_time).select(
        "location", place.alias("place"), F.col("msg_seq").alias("driver_msg_seq"), "driver_id", F.col("ts_ms").alias("driver_ts_ms")
    )
    wait = F.greatest(F.col("driver_ts_ms") - F.col("rider_ts_ms"), F.lit(0))
    return placed.join(numbered, ["location", "place"], "left").select(
        "rider_msg_seq", "location", "rider_id", "rider_ts_ms", "driver_msg_seq", "driver_id", "driver_ts_ms",
        F.when(F.col("driver_msg_seq").isNotNull(), wait).alias("wait_ms"),
    )
