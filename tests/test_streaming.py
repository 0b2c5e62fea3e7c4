"""Streaming jobs against a brute-force replay of the lateness rule,
with several micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import collections
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import at, feed
from tidewater.streaming.landing import MessageLanding
from tidewater.streaming.runner import prepare


def _stage(spark, tables_dir, name, folder, parts):
    """Write a topic as ``parts`` arrival-ordered files, oldest first; return the file groups' folders."""
    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    rows = df.orderBy("arrival_ts", "msg_seq").collect()
    size = math.ceil(len(rows) / parts)
    chunks = []
    for i in range(parts):
        chunk = spark.createDataFrame(rows[i * size:(i + 1) * size], df.schema).coalesce(1)
        path = os.path.join(folder, f"staged-{i:03d}")
        chunk.write.parquet(path)
        chunks.append(path)
    return rows, chunks


def _publish(chunks, topic_dir):
    """Move staged part files into the topic folder, after those already there."""
    os.makedirs(topic_dir, exist_ok=True)
    start = len(os.listdir(topic_dir))
    for i, path in enumerate(chunks, start):
        (part,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        os.rename(os.path.join(path, part), os.path.join(topic_dir, f"part-{i:05d}.parquet"))


def _brute_force_fraud(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r.msg_seq, r)
    large = []
    for r in seen.values():
        f = r.value.split(",")
        while f and f[-1] == "":
            f.pop()
        if len(f) < 6:
            continue
        f = [x.strip(" \t") for x in f[:6]]
        try:
            ts, amount = int(f[2]), float(f[3])
        except ValueError:
            continue
        if amount >= 1000 and not math.isnan(amount):
            large.append((r.arrival_ts, r.msg_seq, f[1], ts, amount))
    large.sort()
    m = None
    keep_w, keep_s = [], []
    for arrival, seq, account, ts, amount in large:
        if not (m is not None and ts - ts % 30000 + 30000 <= m - 5000):
            keep_w.append((account, ts, amount))
        if not (m is not None and ts < m - 5000):
            keep_s.append((account, ts, seq, amount))
        m = ts if m is None else max(m, ts)
    windows = collections.Counter((a, ts - ts % 30000) for a, ts, amount in keep_w if amount > 1000)
    by_account = collections.defaultdict(list)
    for account, ts, seq, amount in keep_s:
        by_account[account].append((ts, seq, round(min(1.0, max(0.0, (amount - 1000) / 4000)), 4)))
    matches = set()
    for items in by_account.values():
        items.sort()
        for (t1, s1, a), (t2, s2, b) in zip(items, items[1:]):
            if a > 0.9 and b > 0.9 and t2 - t1 < 60000:
                matches.add((s1, s2))
    return {k for k, n in windows.items() if n >= 3}, matches


def test_messages_are_not_sorted_before_they_are_dealt_out(spark, tmp_path):
    plans = []

    class Planned(MessageLanding):
        def advance(self, fresh, before, batch_id):
            plans.append(fresh._jdf.queryExecution().sparkPlan().toString())
            return super().advance(fresh, before, batch_id)

    rows = feed(spark, ["made up", "for the test"]).withColumn("topic", F.lit("t"))
    job = prepare(Planned, spark, str(tmp_path / "job"))
    job.process(rows, 0)
    assert "Exchange" in plans[0]
    assert job.messages().count() == 2
THREE_TOPICS = {"rider": "rider_feed", "driver": "driver_feed", "traffic": "traffic_feed"}
