"""Ride requests per zone and minute, and a forecast one minute ahead."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timecols import bucket_of
from tidewater.operators.ranks import values_at

MINUTE_MS = 60_000
RECENT = (1, 2, 3)  # earlier minutes that the forecast looks at
FEATURES = ("usual", *(f"before_{n}" for n in RECENT))


def requests_per_minute(requests: DataFrame) -> DataFrame:
    """``(location, minute, n)`` from requests with a location, each message once."""
    return requests.groupBy("location", bucket_of(F.col("ts_ms"), MINUTE_MS).alias("minute")).agg(F.count(F.lit(1)).alias("n"))


def middle_minute(requests: DataFrame) -> int | None:
    """The minute of the middle request by time (of number n / 2, rounded up); None without requests."""
    found = values_at(requests, (requests.count() + 1) // 2 - 1, [bucket_of(F.col("ts_ms"), MINUTE_MS)])
    return found[0] if found else None


def demand_series(counts: DataFrame, split: int) -> DataFrame:
    """Each zone that had requests up to ``split``, for every minute in which any zone has one.

    ``actual`` is the zone's count, ``before_n`` that of ``n`` minutes earlier and ``usual`` its mean over
    the minutes up to ``split``.  The list of minutes is the only thing copied to all zones: one
    number per minute, whatever the number of requests.
    """
    minutes = counts.agg(F.collect_set("minute")).scalar()
    past = F.col("minute") <= split
    zones = counts.where(past).select("location").distinct()
    series = zones.select("location", F.explode(minutes).alias("minute")).join(counts, ["location", "minute"], "left")
    series = series.select("location", "minute", F.coalesce("n", F.lit(0)).alias("actual"))
    zone = Window.partitionBy("location")
    usual = F.avg(F.when(past, F.col("actual"))).over(zone)
    back = {f"before_{n}": F.coalesce(F.sum("actual").over(zone.orderBy("minute").rangeBetween(-n, -n)), F.lit(0)) for n in RECENT}
    return series.withColumns({"usual": usual, **back})


def train(series: DataFrame) -> PipelineModel | None:
    """A linear regression of a minute's requests on the minutes before; None without rows."""
    if series.isEmpty():
        return None
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LinearRegression(labelCol="actual", solver="normal", regParam=1e-6)]
    return Pipeline(stages=steps).fit(series)


def forecast(series: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``forecast``, never negative; without a usable model the zone's mean."""
    if model is None:
        return series.withColumn("forecast", F.col("usual"))
    found = F.nanvl("prediction", F.col("usual"))
    return model.transform(series).withColumn("forecast", F.greatest(found, F.lit(0.0))).select(*series.columns, "forecast")
