"""Metric roll-ups on made-up polls."""

from __future__ import annotations

import math

from tests.conftest import at
from tidewater.operators import metrics as M


def _samples(spark, rows):
    return spark.createDataFrame(
        [("j", "op", "Map", s, m, v, at(ms)) for s, m, v, ms in rows],
        "job_id STRING, operator_id STRING, description STRING, subtask INT, metric STRING, value STRING, sample_ts TIMESTAMP",
    )


def test_latest_sample_counts_and_bad_values_skip(spark):
    rows = [
        (0, "numRecordsInPerSecond", "1.5", 0), (0, "numRecordsInPerSecond", "10", 15000),
        (1, "numRecordsInPerSecond", " 2e1 ", 15000), (2, "numRecordsInPerSecond", "n/a", 15000),
        (0, "busyTimeMsPerSecond", "100", 15000), (1, "busyTimeMsPerSecond", "300", 15000),
        (0, "idleTimeMsPerSecond", "NaN", 15000), (1, "idleTimeMsPerSecond", "5", 15000),
        (0, "mailboxLatencyMs_mean", "-", 15000),
    ]
    samples = _samples(spark, rows)
    report = M.report(samples).first()
    assert report.records_in_per_s == 30.0
    assert report.busy_ms_per_s == 200.0
    assert math.isnan(report.idle_ms_per_s)
    assert report.mailbox_latency_ms is None and report.records_out_per_s is None
    rollup = {r.metric: r for r in M.rollup(samples).collect()}
    assert rollup["numRecordsInPerSecond"].n_subtasks == 2 and rollup["numRecordsInPerSecond"].value_max == 20.0
    assert math.isnan(rollup["idleTimeMsPerSecond"].value_max)
    assert rollup["mailboxLatencyMs_mean"].n_subtasks == 0 and rollup["mailboxLatencyMs_mean"].value_sum is None
    values = {r.metric: r for r in M.subtask_values(samples).collect()}
    assert values["numRecordsInPerSecond"].subtasks == [0, 1]
    assert values["numRecordsInPerSecond"].metric_values == [10.0, 20.0]
    assert values["mailboxLatencyMs_mean"].subtasks == []
    timeline = {r.poll_start.replace(tzinfo=None): r for r in M.timeline(samples).collect()}
    assert timeline[at(0).replace(tzinfo=None)].records_in_per_s == 1.5
    assert timeline[at(15000).replace(tzinfo=None)].records_in_per_s == 30.0
