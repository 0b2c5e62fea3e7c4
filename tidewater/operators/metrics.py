"""Operator metrics of running stream jobs, polled per subtask.

Per ``(job_id, operator_id, description, subtask, metric)`` only the latest
sample counts; its value counts when it is a number (spaces, sign, exponent,
NaN and Infinity in any case allowed), otherwise that subtask is skipped for
that metric.  NaN propagates through sums and means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import numbers

OPERATOR = ("job_id", "operator_id", "description")
SAMPLE_KEY = (*OPERATOR, "subtask", "metric")
POLL_SECONDS = 15

# Report columns: (output name, metric name, how subtasks combine).
REPORT_FIGURES = (
    ("records_in_per_s", "numRecordsInPerSecond", "sum"),
    ("records_out_per_s", "numRecordsOutPerSecond", "sum"),
    ("busy_ms_per_s", "busyTimeMsPerSecond", "avg"),
    ("idle_ms_per_s", "idleTimeMsPerSecond", "avg"),
    ("mailbox_latency_ms", "mailboxLatencyMs_mean", "avg"),
    ("backpressured_ms_per_s", "backPressuredTimeMsPerSecond", "avg"),
)


def metric_value(value: Column) -> Column:
    return numbers.parse_double_any_case(numbers.strip_control(value))


def latest_values(samples: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per sample key (and ``extra_keys``): the latest sample's numeric value
    (null when it is not a number).  Copies of a sample do not matter."""
    keys = [*SAMPLE_KEY, *extra_keys]
    latest = samples.groupBy(*keys).agg(F.max_by("value", "sample_ts").alias("raw"))
    return latest.select(*keys, metric_value(F.col("raw")).alias("v"))


def with_poll(samples: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    micros = F.unix_micros(F.col("sample_ts"))
    width = F.lit(poll_seconds * 1_000_000).cast("bigint")
    return samples.withColumn("poll_start", F.timestamp_micros(micros - F.pmod(micros, width)))


def rollup(samples: DataFrame) -> DataFrame:
    """Per operator and metric: counted subtasks and their sum, mean and maximum."""
    values = latest_values(samples)
    return values.groupBy(*OPERATOR, "metric").agg(
        F.count("v").alias("n_subtasks"),
        F.sum("v").alias("value_sum"),
        F.avg("v").alias("value_avg"),
        F.max("v").alias("value_max"),
    )


def subtask_values(samples: DataFrame) -> DataFrame:
    """Per operator and metric: counted subtask indexes ascending and their values."""
    values = latest_values(samples)
    agg = values.groupBy(*OPERATOR, "metric").agg(
        F.array_sort(F.collect_list(F.when(F.col("v").isNotNull(), F.struct("subtask", "v")))).alias("_pairs")
    )
    return agg.select(
        *OPERATOR, "metric",
        F.transform("_pairs", lambda p: p.getField("subtask")).alias("subtasks"),
        F.transform("_pairs", lambda p: p.getField("v")).alias("metric_values"),
    )


def _figure(name: str, metric: str, how: str) -> Column:
    v = F.when(F.col("metric") == metric, F.col("v"))
    return (F.sum(v) if how == "sum" else F.avg(v)).alias(name)


def report(samples: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per operator (and ``extra_keys``) with the six load figures."""
    values = latest_values(samples, extra_keys)
    return values.groupBy(*OPERATOR, *extra_keys).agg(*[_figure(*f) for f in REPORT_FIGURES])


def timeline(samples: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """The operator report for every poll window of ``poll_seconds``."""
    return report(with_poll(samples, poll_seconds), ("poll_start",)).select(
        *OPERATOR, "poll_start", *[f[0] for f in REPORT_FIGURES]
    )


def bottlenecks(samples: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Per operator: polls with a busy figure, polls in which no operator of its job
    was busier, and the mean figure.  Only finite figures count."""
    busy = F.col("busy_ms_per_s")
    figures = timeline(samples, poll_seconds).where(busy.isNotNull() & numbers.is_finite(busy))
    highest = F.max(busy).over(Window.partitionBy("job_id", "poll_start"))
    return figures.withColumn("_busiest", (busy == highest).cast("bigint")).groupBy(*OPERATOR).agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum("_busiest").alias("busiest_polls"),
        F.avg(busy).alias("mean_busy_ms_per_s"),
    )
