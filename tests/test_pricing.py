"""Pricing operators: JSON rules, the worked district example and brute force."""

from __future__ import annotations

import collections
import json

from tests.conftest import B, feed
from tidewater.operators import pricing as P

NOON = B + 12 * 3_600_000


def _json(**fields) -> str:
    return json.dumps(fields)


def test_json_rules(spark):
    # made-up messages for the test, one per rule
    riders = feed(spark, [
        '{"location": null, "timestamp": 5}',
        '{"location": "a", "timestamp": "x"}',
        '{"riderId": "r", "location": " a", "timestamp": "7"}',
        '{"riderId": "r", "location": "a", "timestamp": 1.7e12}',
        '{"riderId": "r", "location": "a", "timestamp": 5} trailing',
        '{"riderId": "r", "location": ["a"], "timestamp": 5}',
        '{"riderId": "r", "location": "a", "location": "b", "timestamp": 5}',
        '{"riderId": 12, "location": "a"}',
        '{"riderId": "r", "location": "a", "timestamp": null}',
    ])
    got = {r.msg_seq: r for r in P.parse_riders(riders).collect()}
    assert got[0].reason is None and got[0].location is None and got[0].ts_ms == 5
    assert got[1].reason == "bad_timestamp"
    assert got[2].reason is None and got[2].location == "a" and got[2].ts_ms == 7
    assert got[3].reason == "bad_timestamp"
    assert got[4].reason == "not_json"
    assert got[5].reason == "bad_field"
    assert got[6].location == "b"
    assert got[7].rider_id == "12" and got[7].ts_ms == 0
    assert got[8].reason == "bad_timestamp"
    drivers = feed(spark, [
        '{"location": "a", "isAvailable": "TRUE", "timestamp": "5"}',
        '{"location": "a", "isAvailable": "yes"}',
        '{"location": "a", "isAvailable": 1}',
        '{"location": "a", "isAvailable": " true "}',
    ])
    assert [r.is_available for r in P.parse_drivers(drivers).orderBy("msg_seq").collect()] == [True, False, False, True]
    traffic = feed(spark, ['{"location": "a"}', '{"location": "a", "congestionLevel": 3.5}',
                           '{"location": "a", "congestionLevel": "2"}', '{"location": "a", "congestionLevel": "high"}'])
    got = [(r.congestion_level, r.ts_ms, r.reason) for r in P.parse_traffic(traffic).orderBy("msg_seq").collect()]
    assert got == [(1, 0, None), (None, 0, "bad_level"), (2, 0, None), (None, 0, "bad_level")]


def _district(spark, start):
    riders = feed(spark, [_json(riderId=f"r{s}", location="d1", destination="d2", timestamp=start + s * 1000)
                          for s in (1, 4, 9)])
    drivers = feed(spark, [
        _json(driverId="a", location="d1", isAvailable=True, timestamp=start + 2000),
        _json(driverId="b", location="d1", isAvailable=False, timestamp=start + 3000),
        _json(driverId="a", location="d1", isAvailable=True, timestamp=start + 11000),
    ])
    traffic = feed(spark, [_json(location="d1", congestionLevel=3, timestamp=start),
                           _json(location="d1", congestionLevel=5, timestamp=start + 10000)])
    r = P.accepted(P.parse_riders(riders), P.RIDER_COLUMNS)
    d = P.accepted(P.parse_drivers(drivers), P.DRIVER_COLUMNS)
    t = P.accepted(P.parse_traffic(traffic), P.TRAFFIC_COLUMNS)
    return r, d, t


def test_worked_district_example(spark):
    riders, drivers, traffic = _district(spark, NOON)
    pairs = P.interval_join(riders, drivers)
    assert pairs.count() == 6
    windows = P.window_rollup(pairs)
    got = sorted((r.window_start_ms - NOON, r.span_start_ms - NOON, r.span_end_ms - NOON, r.demand, r.supply)
                 for r in windows.collect())
    assert got == [(0, -8000, 9000, 3, 3), (10000, 1000, 11000, 3, 3)]
    prices = P.price_windows(P.congestion_asof(windows, traffic)).orderBy("window_start").collect()
    assert [(r.congestion_level, r.price) for r in prices] == [(3, 14.0), (5, 18.0)]
    assert prices[0].message == '{"location":"d1","price":14.00,"demand":3,"supply":3}'
    distinct = P.price_windows(P.congestion_asof(P.distinct_rollup(riders, drivers), traffic)).orderBy("window_start").collect()
    assert [(r.demand, r.supply, r.price) for r in distinct] == [(3, 1, 42.0), (3, 1, 54.0)]


def test_night_factor_and_missing_traffic(spark):
    riders, drivers, traffic = _district(spark, B)  # midnight
    pairs = P.interval_join(riders, drivers)
    prices = P.price_windows(P.congestion_asof(P.window_rollup(pairs), traffic)).orderBy("window_start").collect()
    assert [r.price for r in prices] == [21.0, 27.0]
    no_traffic = traffic.limit(0)
    assert {r.price for r in P.price_windows(P.congestion_asof(P.window_rollup(pairs), no_traffic)).collect()} == {15.0}
    edges = spark.createDataFrame([(22 * 3_600_000,), (22 * 3_600_000 + 1,), (6 * 3_600_000,), (6 * 3_600_000 - 1,)],
                                  "end_ms BIGINT")
    from pyspark.sql import functions as F
    assert [r[0] for r in edges.select(P.night_factor(F.col("end_ms"))).collect()] == [1.0, 1.5, 1.0, 1.5]


def test_counted_rollup_equals_pairs(spark):
    # made-up surge for the test: many riders and drivers in one zone, with equal
    # times and partners exactly at the tolerance
    seconds_r = [0, 0, 1, 5, 10, 10, 10, 19.999, 20, 25, 40]
    seconds_d = [0, 0, 10, 10, 20, 30, 30.001, 50]
    riders = feed(spark, [_json(riderId=f"r{i}", location="z", timestamp=NOON + int(s * 1000))
                          for i, s in enumerate(seconds_r)])
    drivers = feed(spark, [_json(driverId=f"d{i}", location="z", isAvailable=True, timestamp=NOON + int(s * 1000))
                           for i, s in enumerate(seconds_d)])
    r = P.accepted(P.parse_riders(riders.unionByName(riders)), P.RIDER_COLUMNS)  # landing copies included
    d = P.accepted(P.parse_drivers(drivers), P.DRIVER_COLUMNS)
    expected = sorted(map(tuple, P.window_rollup(P.interval_join(r, d)).collect()))
    assert expected == sorted(map(tuple, P.counted_rollup(r, d).collect()))
    assert sum(row[5] for row in expected) > 20


def _rollup_of_pairs(pairs):
    """Distinct riders and drivers per window, counted from the pairs themselves."""
    windows = collections.defaultdict(lambda: [set(), set(), 0])
    for p in pairs:
        w = windows[p.location, p.pair_ts_ms - p.pair_ts_ms % 10_000]
        w[0].add(p.rider_id), w[1].add(p.driver_id)
        w[2] += 1
    return {k: (len(r - {None}), len(d - {None}), n) for k, (r, d, n) in windows.items()}


def test_times_at_the_ends_of_the_range(spark):
    ends = [2**63 - 1, 2**63 - 2, -(2**63), -(2**63) + 9, 0]
    riders = feed(spark, [_json(riderId=f"r{i}", location="z", timestamp=t) for i, t in enumerate(ends)])
    drivers = feed(spark, [_json(driverId=f"d{i}", location="z", isAvailable=True, timestamp=t) for i, t in enumerate(ends)])
    r, d = P.accepted(P.parse_riders(riders), P.RIDER_COLUMNS), P.accepted(P.parse_drivers(drivers), P.DRIVER_COLUMNS)
    pairs = P.interval_join(r, d).collect()
    assert len(pairs) == 9
    assert sum(w.pairs for w in P.distinct_rollup(r, d).collect()) == 9
    assert sum(w.demand for w in P.counted_rollup(r, d).collect()) == 9
    assert [(u.requests, u.unmatched) for u in P.unmet_demand(r, d).collect() if u.window_start is None] == [(4, 0)]


def test_hot_bucket_of_the_join_is_split(spark):
    """Both sides of the join are shuffled by the join itself, which skew handling needs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        base = spark.range(0, 12_000, 1, 8).selectExpr("id AS msg_seq", "uuid() AS party", "if(id % 10 = 0, 'z' || id, 'hot') AS location", "0L AS ts_ms")
        riders = base.withColumnRenamed("party", "rider_id")
        drivers = base.where("msg_seq % 400 = 1").withColumnRenamed("party", "driver_id").selectExpr("*", "true AS is_available")
        joined = P.interval_join(riders, drivers)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_dense_surge_is_counted_with_running_sums(spark):
    """A message's cost must not grow with the number of partners in reach, so no window frame may slide."""
    base = spark.range(0, 20_000, 1, 2).selectExpr("id AS msg_seq", "'z' AS location", f"{NOON} + id AS ts_ms", "'p' || id AS party")
    riders, drivers = base.withColumnRenamed("party", "rider_id"), base.withColumnRenamed("party", "driver_id").selectExpr("*", "true AS is_available")
    counted = P.counted_rollup(riders, drivers)
    # a pair per partner at or before a rider and strictly before a driver: 2i + 1 at time i, 20,001 once the tolerance is full
    got = {r.window_start_ms - NOON: r.demand for r in counted.collect()}
    assert got == {0: 10_000**2, 10_000: 10_000 * 20_001}
    for rows in (counted, P.distinct_rollup(riders, drivers), P.unmet_demand(riders, drivers)):
        assert "RangeFrame" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_windows_wider_than_the_tolerance(spark):
    seconds = [0, 3, 4.999, 5, 9, 14.999, 15, 16, 19.999, 24, 29.999, 30, 34.999, 35, 60]
    riders = feed(spark, [_json(riderId=f"r{i % 4}", location="z", timestamp=NOON + int(s * 1000)) for i, s in enumerate(seconds)])
    drivers = feed(spark, [_json(driverId=f"d{i % 3}", location="z", isAvailable=True, timestamp=NOON + int(s * 1000) + 1)
                           for i, s in enumerate(seconds[::2])])
    r, d = P.accepted(P.parse_riders(riders), P.RIDER_COLUMNS), P.accepted(P.parse_drivers(drivers), P.DRIVER_COLUMNS)
    pairs = P.interval_join(r, d, 5_000)
    assert sorted(map(tuple, P.counted_rollup(r, d, 15_000, 5_000).collect())) == sorted(
        map(tuple, P.window_rollup(pairs, 15_000, 5_000).collect()))
    windows = collections.defaultdict(lambda: (set(), set()))
    for p in pairs.collect():
        found = windows[p.pair_ts_ms - p.pair_ts_ms % 15_000]
        found[0].add(p.rider_id), found[1].add(p.driver_id)
    assert {w.window_start_ms: (w.demand, w.supply) for w in P.distinct_rollup(r, d, 15_000, 5_000).collect()} == {
        start: (len(r), len(d)) for start, (r, d) in windows.items()}
