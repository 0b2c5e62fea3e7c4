"""Analyses over the event feeds against plain Python on small made-up rows."""

import random

from pyspark.sql import functions as F

from tests.conftest import B, at, feed
from tidewater.operators import atm, demand, fraud_model


def _transactions(spark, rows):
    """Transactions from (account, ms, amount, machine)."""
    lines = [f"T{i},{account},{B + ms},{amount},Town,{machine}" for i, (account, ms, amount, machine) in enumerate(rows)]
    return atm.ingest(feed(spark, lines))


def test_machines_used_before_fraud_began(spark):
    transactions = _transactions(spark, [
        ("a", 0, 20, "m1"), ("a", 90_000, 4900, "m2"), ("a", 95_000, 4900, "m2"), ("a", 99_000, 30, "m3"),
        ("b", 0, 20, "m1"), ("b", 5, 20, "m1"), ("c", 0, 4900, ""), ("a", 99_999, 30, "m1"),
    ])
    rows = {r.atm_id: (r.accounts, r.later_alerted, r.share) for r in atm.compromise_points(transactions.union(transactions)).collect()}
    assert rows == {"m1": (2, 1, 0.5), "m2": (1, 0, 0.0), "m3": (1, 0, 0.0)}


def test_corrections_turn_live_alerts_into_those_of_all_data(spark):
    sequences = spark.createDataFrame(
        [("a", 1, 2, B, "same"), ("a", 2, 3, B, "live only")], "account_id string, first_msg_seq long, second_msg_seq long, second_ts_ms long, message string"
    )
    windows = spark.createDataFrame([("a", at(0), "3"), ("b", at(0), "4")], "account_id string, window_end timestamp, message string")
    complete = spark.createDataFrame([("a", at(0), "3"), ("b", at(0), "5"), ("b", at(30_000), "3")], windows.schema)
    rows = atm.alert_corrections(sequences, windows, sequences.where("message = 'same'"), complete).collect()
    assert {(r.correction, r.alert_type, r.account_id, r.live_message, r.full_message) for r in rows} == {
        ("withdrawn", "sequence", "a", "live only", None), ("changed", "window", "b", "4", "5"), ("missed", "window", "b", None, "3"),
    }
    assert len(rows) == 3


def test_training_labels_rest_on_the_training_time_alone(spark):
    # the third large withdrawal of the window, which makes it an alert, comes after the split
    large = _transactions(spark, [("a", 0, 1500, "m"), ("a", 10, 1500, "m"), ("a", 20, 1500, "m"), ("b", 30, 1500, "m")])
    rows = fraud_model.with_recent_activity(large)
    past = fraud_model.first_half(rows)
    assert {r.msg_seq: r.label for r in fraud_model.labelled(rows.where(past), large.where(past)).collect()} == {0: 0, 1: 0}
    assert {r.msg_seq: r.label for r in fraud_model.labelled(rows.where(~past), large).collect()} == {2: 1, 3: 0}


def test_demand_series_and_forecast(spark):
    pick = random.Random(4)
    requests = [(zone, pick.randrange(40) * 60_000 + 5) for zone, n in (("a", 300), ("b", 60)) for _ in range(n)] + [("late", 39 * 60_000)]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(requests)], "msg_seq long, location string, ts_ms long")
    split = demand.middle_minute(rows)
    minutes = sorted(ms // 60_000 for _, ms in requests)
    assert split == minutes[(len(minutes) + 1) // 2 - 1]
    series = demand.demand_series(demand.requests_per_minute(rows), split)
    count = lambda zone, minute: sum(r == zone and ms // 60_000 == minute for r, ms in requests)
    found = series.collect()
    assert {(r.location, r.minute) for r in found} == {(zone, m) for zone in "ab" for m in set(minutes)}
    for r in found:
        assert (r.actual, r.before_1, r.before_3) == tuple(count(r.location, r.minute - n) for n in (0, 1, 3))
    later = demand.forecast(series.where(F.col("minute") > split), demand.train(series.where(F.col("minute") <= split)))
    assert later.where("forecast is null or isnan(forecast) or forecast < 0").count() == 0
    empty = rows.where("false")
    assert demand.middle_minute(empty) is None and demand.train(demand.demand_series(demand.requests_per_minute(empty), 0)) is None


def test_recent_activity_of_a_busy_account_uses_running_counts(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aab"), rng.randrange(0, 200_000, 500), rng.choice([1200, 1500, 4900]), "m") for _ in range(150)]
    activity = fraud_model.with_recent_activity(atm.large_transactions(_transactions(spark, rows)))
    for r in activity.collect():
        account, ms, _, _ = rows[r.msg_seq]
        earlier = [(ms - t, amount) for who, t, amount, _ in rows if who == account and t < ms]
        assert r.recent == min(sum(ago <= atm.WINDOW_MS for ago, _ in earlier), 5)
        assert r.recent_risky == any(ago <= atm.RISK_WITHIN_MS and amount == 4900 for ago, amount in earlier)
    frames = activity._jdf.queryExecution().analyzed().toString().split("specifiedwindowframe(RangeFrame, ")[1:]
    assert frames and all(frame.startswith("unboundedpreceding") for frame in frames)
