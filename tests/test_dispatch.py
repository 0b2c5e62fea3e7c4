"""Dispatch of drivers to ride requests against a plain first-come, first-served loop."""

import random

from tests.conftest import at
from tidewater.operators.dispatch import dispatch

RIDERS = "msg_seq BIGINT, arrival_ts TIMESTAMP, rider_id STRING, location STRING, destination STRING, ts_ms BIGINT"
DRIVERS = "msg_seq BIGINT, arrival_ts TIMESTAMP, driver_id STRING, location STRING, is_available BOOLEAN, ts_ms BIGINT"


def _expected(riders, drivers, tolerance):
    free = sorted({(d[5], d[0], d[3]) for d in drivers if d[3] is not None and d[4]})
    taken = {}
    for ts, seq, zone in sorted({(r[5], r[0], r[3]) for r in riders if r[3] is not None}):
        offer = next((o for o in free if o[2] == zone and abs(o[0] - ts) <= tolerance), None)
        if offer:
            free.remove(offer)
        taken[seq] = offer and offer[1]
    return taken


def _check(spark, riders, drivers, tolerance=10_000):
    rows = dispatch(spark.createDataFrame(riders, RIDERS), spark.createDataFrame(drivers, DRIVERS), tolerance).collect()
    assert len({r.rider_msg_seq for r in rows}) == len(rows)
    assert {r.rider_msg_seq: r.driver_msg_seq for r in rows} == _expected(riders, drivers, tolerance)
    for r in rows:
        assert r.wait_ms == (None if r.driver_ts_ms is None else max(r.driver_ts_ms - r.rider_ts_ms, 0))


def test_equals_a_plain_loop_over_busy_and_quiet_minutes(spark):
    pick = random.Random(5)

    def when():  # some surges within a few ms, some messages minutes apart, some without a time
        return pick.choice([0, 59_995 + pick.randrange(12), pick.randrange(400_000), pick.randrange(400_000), -5])

    riders = [(i, at(i), f"r{i}", pick.choice(["a", "a", "b", None]), "x", when()) for i in range(500)]
    drivers = [(i, at(i), f"d{i % 40}", pick.choice(["a", "b", "b", None]), pick.choice([True, True, False, None]), when()) for i in range(600)]
    _check(spark, riders + riders[:50], drivers + drivers[:50])
    _check(spark, riders, drivers, tolerance=90_000)


def test_extreme_times_and_missing_sides(spark):
    riders = [(1, at(0), "r", "a", "x", 2**63 - 1), (2, at(0), "r", "a", "x", -(2**63)), (3, at(0), "r", "a", "x", 7)]
    rows = dispatch(spark.createDataFrame(riders, RIDERS), spark.createDataFrame([], DRIVERS)).collect()
    assert [r.driver_msg_seq for r in rows] == [None] * 3
    drivers = [(5, at(0), "d", "a", True, 2**63 - 1), (6, at(0), "d", "a", True, 10_008)]
    rows = dispatch(spark.createDataFrame(riders, RIDERS), spark.createDataFrame(drivers, DRIVERS)).collect()
    assert {r.rider_msg_seq: r.driver_msg_seq for r in rows} == {1: 5, 2: None, 3: None}
    assert dispatch(spark.createDataFrame([], RIDERS), spark.createDataFrame(drivers, DRIVERS)).collect() == []
