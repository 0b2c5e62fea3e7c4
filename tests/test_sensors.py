"""Sensor operators: parsing rules, quality limits, smoothing and messages."""

from __future__ import annotations

from tests.conftest import B, feed
from tidewater.operators import sensors as S


def _readings(spark, rows):
    """Readings from (temperature, seconds after B, voltage)."""
    lines = [f"{B + int(sec * 1000)},1,1,{t},40.0,300.0,{v}" for t, sec, v in rows]
    return S.accepted(S.parse_readings(feed(spark, lines)))


def test_fold_mean_and_message(spark):
    kept = S.quality_filter(_readings(spark, [(10.0, 0, 2.5), (20.0, 1, 2.5), (30.0, 2, 2.5)]))
    fold = S.window_fold(kept).first()
    assert (fold.temperature, fold.n_readings, fold.ts_raw, fold.humidity) == (22.5, 3, B, None)
    assert S.window_fold(kept, noise=True).first().temperature == 26.0
    assert S.window_mean(kept).first().avg_temperature == 20.0
    message = S.assessment_messages(S.window_fold(kept)).first().message
    assert message == '{"moteId":1,"temp":22.50,"ts":1704067200000} | hash:38220'


def test_fold_follows_arrival_order(spark):
    # arrivals are one second apart in list order; event times are reversed
    kept = S.quality_filter(_readings(spark, [(30.0, 2, 2.5), (20.0, 1, 2.5), (10.0, 0, 2.5)]))
    assert S.window_fold(kept).first().temperature == 17.5


def test_one_reading_window_keeps_its_measures(spark):
    fold = S.window_fold(S.quality_filter(_readings(spark, [(21.5, 0, 2.5)]))).first()
    assert (fold.temperature, fold.humidity, fold.light, fold.voltage) == (21.5, 40.0, 300.0, 2.5)


def test_quality_limits_and_reasons(spark):
    rows = [(50.0, 0, 2.5), (49.9, 1, 2.8), (float("nan"), 2, 2.5), (20.0, 3, float("nan")),
            (float("-inf"), 4, 2.5), (float("inf"), 5, 2.5)]
    lines = [f"{B + i},1,1,{'NaN' if t != t else ('Infinity' if t == float('inf') else ('-Infinity' if t == float('-inf') else t))},1,1,{'NaN' if v != v else v}"
             for i, (t, _, v) in enumerate(rows)]
    readings = S.accepted(S.parse_readings(feed(spark, lines)))
    reasons = {r.msg_seq: r.reason for r in S.quality_rejects(readings).collect()}
    assert reasons == {0: "temperature_high", 1: "voltage_high", 2: "temperature_missing", 3: "voltage_missing",
                       5: "temperature_high"}
    assert [r.msg_seq for r in S.quality_filter(readings).collect()] == [4]


def test_dirty_lines(spark):
    # made-up messages for the test, one per rule
    values = ["timestamp,epoch,moteid", "5,1,,,,,", "5,1,2", "5,1,,20.0", "5, 1,2", "5,1,2,nan", "1704067200,1,2,20.0",
              "5,1,2, 20.5 ,,,2.5,extra"]
    got = {r.msg_seq: r for r in S.parse_readings(feed(spark, values)).collect()}
    assert [got[i].reason for i in range(8)] == [
        "header", "too_few_fields", None, "bad_integer", "bad_integer", "bad_measure", None, None]
    assert got[2].temperature is None and got[2].voltage is None
    assert got[6].event_time.timestamp() == 1704067200
    assert got[7].temperature == 20.5 and got[7].humidity is None and got[7].voltage == 2.5
