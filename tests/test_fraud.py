"""Fraud operators: parsing rules, boundary cases and a brute-force comparison."""

from __future__ import annotations

import collections
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import B, feed
from tidewater.operators import atm
from tidewater.plans import fraud


def _lines(account: str, rows: list[tuple[float, float]]) -> list[str]:
    """Transaction lines for one account from (amount, seconds after B)."""
    return [f"TXN{i},{account},{B + int(round(sec * 1000))},{amount},City,ATM-1" for i, (amount, sec) in enumerate(rows)]


def _alerts(spark, rows):
    txns = atm.ingest(feed(spark, _lines("A1", rows)))
    seq = atm.risk_sequence(atm.with_fraud_score(atm.large_transactions(txns))).collect()
    win = atm.window_alerts(txns).collect()
    return seq, win


def test_matches_overlap_and_small_amounts_are_invisible(spark):
    seq, win = _alerts(spark, [(4700, 0), (50, 5), (4800, 10), (5000, 20)])
    assert sorted((r.first_score, r.second_score) for r in seq) == [(0.925, 0.95), (0.95, 1.0)]
    assert sorted(r.message.split(": ")[1] for r in seq) == ["0.93, 0.95", "0.95, 1.00"]
    assert [(r.alert_count, r.total) for r in win] == [(3, 14500.0)]
    assert win[0].message == "[ALERT] Account: A1 | Count: 3, Total: 14500.0"


def test_exactly_1000_breaks_a_run_and_is_not_counted(spark):
    seq, win = _alerts(spark, [(4700, 0), (1000, 5), (4800, 10)])
    assert seq == [] and win == []


def test_gap_limit_is_exclusive(spark):
    seq, _ = _alerts(spark, [(5000, 0), (5000, 60), (5000, 119.999)])
    assert [(r.first_ts_ms - B, r.second_ts_ms - B) for r in seq] == [(60000, 119999)]


@pytest.mark.parametrize("amount,expected", [(4600.20, 0), (4600.21, 1)])
def test_score_rounding_at_the_threshold(spark, amount, expected):
    seq, _ = _alerts(spark, [(amount, 0), (5000, 1)])
    assert len(seq) == expected


def test_window_end_is_exclusive(spark):
    _, win = _alerts(spark, [(1500, 28), (1500, 29.999), (1500, 30)])
    assert win == []


def test_heuristic_needs_a_total_above_5000(spark):
    txns = atm.ingest(feed(spark, _lines("A1", [(1500, 0), (1500, 1), (1500, 2)])))
    assert atm.window_alerts(txns).count() == 1
    assert atm.heuristic_flags(txns).count() == 0


def test_dirty_lines(spark):
    # made-up lines for the test, one per parsing rule
    values = [
        "T1, A1 , 5 , 1200 ,X,M1,extra",
        "T1,A1,5,1200,X,",
        "T1,A1,5.0,1200,X,M1",
        "T1,A1,5,abc,X,M1",
        "T1,A1,5,NaN,X,M1",
        "T1,A1,5,-Infinity,X,M1",
        "T1,A1,5,1e3,X,M1",
        "T1,A1,12,50,X,M1",
    ]
    parsed = {r.msg_seq: r for r in atm.parse_transactions(feed(spark, values)).collect()}
    assert parsed[0].reason is None and (parsed[0].account_id, parsed[0].ts_ms, parsed[0].atm_id) == ("A1", 5, "M1")
    assert parsed[1].reason == "too_few_fields"
    assert parsed[2].reason == "bad_time"
    assert parsed[3].reason == "bad_amount"
    assert parsed[4].reason is None and math.isnan(parsed[4].amount)
    assert parsed[6].amount == 1000.0
    large = {r.msg_seq for r in atm.large_transactions(atm.accepted(atm.parse_transactions(feed(spark, values)))).collect()}
    assert large == {0, 6}


def test_copies_count_once(spark):
    lines = _lines("A1", [(1500, 0), (1500, 1), (1500, 2)])
    df = feed(spark, lines)
    doubled = df.unionByName(df.filter(F.col("msg_seq") == 2))
    assert atm.window_alerts(atm.accepted(atm.parse_transactions(doubled))).first().alert_count == 3
    assert atm.ingest(doubled).count() == 3


# ------------------------------------------------------------ brute force ---

def _java_trim(x: str) -> str:
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", x)


def _brute_force(rows):
    accepted = {}
    for seq, _, value in rows:
        f = value.split(",")
        while f and f[-1] == "":
            f.pop()
        if len(f) < 6:
            continue
        f = [_java_trim(x) for x in f[:6]]
        if not re.fullmatch(r"[+-]?[0-9]+", f[2]):
            continue
        if not re.fullmatch(r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)", f[3]):
            continue
        accepted[seq] = (f[1], int(f[2]), float(f[3]))
    def score(a):
        return round(min(1.0, max(0.0, (a - 1000) / 4000)), 4)

    by_account = collections.defaultdict(list)
    windows = collections.Counter()
    for seq, (acc, ts, amount) in accepted.items():
        if amount >= 1000 and not math.isnan(amount):
            by_account[acc].append((ts, seq, amount))
        if amount > 1000 and not math.isnan(amount):
            windows[(acc, ts - ts % 30000)] += 1
    matches = set()
    for acc, items in by_account.items():
        items.sort()
        for (t1, s1, a1), (t2, s2, a2) in zip(items, items[1:]):
            if score(a1) > 0.9 and score(a2) > 0.9 and t2 - t1 < 60000:
                matches.add((s1, s2))
    return len(accepted), matches, {k for k, v in windows.items() if v >= 3}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_brute_force_on_tables(spark, tables_dir, name):
    tables_dir = os.path.join(os.path.dirname(tables_dir), name)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/atm_feed.parquet").collect()]
    n_accepted, matches, windows = _brute_force(rows)
    assert fraud.atm_ingest(spark, tables_dir).count() == n_accepted
    got = {(r.first_msg_seq, r.second_msg_seq) for r in fraud.atm_risk_sequence(spark, tables_dir).collect()}
    assert got == matches
    got_w = {(r.account_id, int(r.window_start.timestamp() * 1000)) for r in fraud.atm_window_alerts(spark, tables_dir).collect()}
    assert got_w == windows
    ingest = {r.msg_seq for r in fraud.atm_ingest(spark, tables_dir).collect()}
    rejects = {r.msg_seq for r in fraud.atm_ingest_rejects(spark, tables_dir).collect()}
    assert not ingest & rejects and len(ingest | rejects) == len({r[0] for r in rows})


def _withdrawals(spark, rows):
    """Accepted transactions of one account from (ts_ms, amount) pairs, made up for the test."""
    return atm.accepted(atm.parse_transactions(feed(spark, [f"T{i},A,{t},{a},X,M" for i, (t, a) in enumerate(rows)])))


def test_any_time_in_range_is_accepted(spark):
    top, low = 2**63 - 1, -(2**63)
    rows = _withdrawals(spark, [(top, 5000), (top - 1, 5000), (top - 2, 5000), (low, 5000), (low + 5, 5000), (low, 5000), (0, 5000)])
    windows = atm.window_alerts(rows).collect()
    assert [(w.alert_count, w.total, w.window_start, w.window_end) for w in windows] == [(3, 15000.0, None, None)] * 2
    matches = atm.risk_sequence(atm.with_fraud_score(atm.large_transactions(rows))).collect()
    assert sorted((m.first_msg_seq, m.second_msg_seq) for m in matches) == [(1, 0), (2, 1), (3, 5), (5, 4)]
    assert [r.msg_seq for r in atm.late_transactions(rows).orderBy("msg_seq").collect()] == [3, 4, 5, 6]
    assert {r.alert_time for r in atm.alert_feed(atm.risk_sequence(atm.with_fraud_score(rows)), atm.window_alerts(rows)).collect()} == {None}


@pytest.mark.parametrize(
    "amounts, total",
    [
        (["1e25", "1500", "1500"], 1e25),
        (["9e19"] * 3, 2.7e20),
        (["1000.1", "1000.2", "1000.3"], 3000.6),
        (["1e300", "1e300", "1e25"], 2e300),
        (["3e37"] * 4, 1.2e38),
        (["1e30", "1e20", "2000.5"], 1.0000000001e30),
        (["Infinity", "1e25", "2000"], float("inf")),
    ],
)
def test_totals_of_any_size(spark, amounts, total):
    rows = _withdrawals(spark, [(i, a) for i, a in enumerate(amounts)])
    assert [w.total for w in atm.window_alerts(rows).collect()] == [total]
    flags = atm.heuristic_flags(rows).collect()
    assert [(f.window_count, f.window_total) for f in flags] == ([(len(amounts), total)] * len(amounts) if total > 5000 else [])


def test_a_failing_model_loses_no_row(spark):
    """A made-up model that is slow for some accounts and fails at first for others."""
    import time

    def unreliable():
        seen = {}

        def score(accounts, amounts):
            first = accounts.iloc[0]
            seen[first] = seen.get(first, 0) + 1
            if first.startswith("slow"):
                time.sleep(1)
            if first.startswith("down") or (first.startswith("shaky") and seen[first] < 2):
                raise ConnectionError("no answer")
            return amounts * 0 + 0.25

        return score

    rows = [(i, f"{kind}{i}", 3000.0) for i, kind in enumerate(["good", "slow", "shaky", "down"] * 5)]
    transactions = spark.createDataFrame(rows, "msg_seq long, account_id string, amount double")
    scored = atm.with_model_score(transactions, unreliable, rows_per_call=1, timeout_s=0.3, retries=1).collect()
    assert len(scored) == 20
    for row in scored:
        answered = row.account_id.startswith(("good", "shaky"))
        assert (row.model_answered, row.fraud_score) == ((True, 0.25) if answered else (False, 0.5))
