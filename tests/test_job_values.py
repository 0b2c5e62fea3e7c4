"""Values of whole jobs, recomputed in Python from simpler ones."""

from __future__ import annotations

import collections
import glob
import math
import os

import pytest

from tests.conftest import feed
from tidewater.plans import fraud, metrics, quality, sensors


def ms(timestamp) -> int:
    return round(timestamp.timestamp() * 1000)


def test_model_scores_equal_the_formula(spark, tables_dir):
    scored = {r.msg_seq: r.fraud_score for r in fraud.atm_model_score(spark, tables_dir).collect()}
    large = fraud.atm_high_amount(spark, tables_dir).collect()
    assert scored == {r.msg_seq: pytest.approx(min(1.0, max(0.0, (r.amount - 1000) / 4000)), abs=6e-5) for r in large}


def test_alert_summary_and_evidence(spark, tables_dir):
    alerts = fraud.atm_fraud_alerts(spark, tables_dir).collect()
    expected = collections.defaultdict(lambda: [0, 0, []])
    for a in alerts:
        expected[a.account_id][a.alert_type == "window"] += 1
        expected[a.account_id][2].append(a.alert_time)
    summary = fraud.atm_account_alert_summary(spark, tables_dir).collect()
    assert {tuple(r) for r in summary} == {(a, s, w, min(t), max(t)) for a, (s, w, t) in expected.items()}

    behind = collections.defaultdict(list)
    for e in fraud.atm_alert_evidence(spark, tables_dir).collect():
        behind[e.alert_type, e.alert_msg_seq].append(e)
    sequences = {(r.first_msg_seq, r.second_msg_seq) for r in fraud.atm_risk_sequence(spark, tables_dir).collect()}
    assert {tuple(sorted((e.msg_seq for e in v), key=lambda m: m != k[1])) for k, v in behind.items() if k[0] == "sequence"} == sequences
    windows = {(r.account_id, r.window_end): (r.alert_count, r.total) for r in fraud.atm_window_alerts(spark, tables_dir).collect()}
    assert {
        (v[0].account_id, v[0].alert_time): (len(v), pytest.approx(math.fsum(e.amount for e in v)))
        for k, v in behind.items() if k[0] == "window"
    } == windows


def test_fraud_model_ranks_later_withdrawals(spark, tables_dir):
    order = sorted((r.ts_ms, r.msg_seq) for r in fraud.atm_high_amount(spark, tables_dir).collect())
    behind = {r.msg_seq for r in fraud.atm_alert_evidence(spark, tables_dir).collect()}
    rows = fraud.atm_fraud_model(spark, tables_dir).collect()
    assert {r.msg_seq: r.label for r in rows} == {seq: int(seq in behind) for _, seq in order[len(order) // 2 :]}
    assert all(0 <= r.score <= 1 for r in rows)
    good, bad = ([r.score for r in rows if r.label == label] for label in (0, 1))
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(good) / len(bad) >= 0.7


def test_location_hops(spark, tables_dir):
    by_account = collections.defaultdict(list)
    for r in fraud.atm_high_amount(spark, tables_dir).collect():
        if r.location:
            by_account[r.account_id].append((r.ts_ms, r.msg_seq, r.location, r.atm_id))
    expected = {
        (account, a[1], a[0], a[2], a[3], b[1], b[0], b[2], b[3], b[0] - a[0])
        for account, rows in by_account.items()
        for a, b in zip(sorted(rows), sorted(rows)[1:])
        if a[2] != b[2] and b[0] - a[0] < 60_000
    }
    found = fraud.atm_location_hops(spark, tables_dir).collect()
    assert expected and len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_bottlenecks(spark, tables_dir):
    polls, figures = collections.defaultdict(list), collections.defaultdict(list)
    for r in metrics.metrics_operator_timeline(spark, tables_dir).collect():
        if r.busy_ms_per_s is not None and math.isfinite(r.busy_ms_per_s):
            polls[r.job_id, r.poll_start].append(r.busy_ms_per_s)
            figures[r.job_id, r.operator_id, r.description].append((r.poll_start, r.busy_ms_per_s))
    expected = {
        key: (len(v), sum(busy == max(polls[key[0], poll]) for poll, busy in v), pytest.approx(sum(b for _, b in v) / len(v)))
        for key, v in figures.items()
    }
    assert {tuple(r)[:3]: tuple(r)[3:] for r in metrics.metrics_bottlenecks(spark, tables_dir).collect()} == expected


def test_device_quality(spark, tables_dir):
    expected = collections.defaultdict(collections.Counter)
    for r in sensors.sensor_ingest(spark, tables_dir).collect():
        missing = lambda x: x is None or math.isnan(x)
        reason = (
            "temperature_missing" if missing(r.temperature) else "temperature_high" if r.temperature >= 50
            else "voltage_missing" if missing(r.voltage) else "voltage_high" if r.voltage >= 2.8 else "kept"
        )
        expected[r.mote_id].update(["readings", reason])
    rows = sensors.sensor_device_quality(spark, tables_dir).collect()
    assert {r.mote_id: collections.Counter({k: v for k, v in r.asDict().items() if k != "mote_id" and v}) for r in rows} == expected


def test_reordered_smoothing(spark):
    """Made-up readings of one device that arrive out of order."""
    from tidewater.operators import sensors as S

    base = 1_704_067_200_000
    rows = feed(spark, [f"{base + t},1,7,{x},1,1,2.5" for t, x in ((2000, 30), (0, 10), (1000, 20))])
    kept = S.quality_filter(S.accepted(S.parse_readings(rows)))
    by_time = S.window_fold(kept, order=("event_time", "arrival_ts", "msg_seq")).first()
    assert (by_time.temperature, by_time.ts_raw, by_time.n_readings) == (22.5, base, 3)
    assert S.window_fold(kept).first().temperature == 20.0
