"""A fraud model trained on past withdrawals.

No feed says what was fraud, so a large withdrawal counts as suspicious when it
stands behind an alert.  The model sees only the withdrawal itself and those
before it, so it can score each one as it happens.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.timecols import bucket_of, offset_in_window
from tidewater.operators import atm
from tidewater.operators.ranks import BLOCK, values_at

FEATURES = ("fraud_score", "risky", "recent", "recent_risky", "risky_pair", "busy")


def with_recent_activity(large: DataFrame, recent_ms: int = atm.WINDOW_MS, within_ms: int = atm.RISK_WITHIN_MS) -> DataFrame:
    """Large withdrawals, one row per message, with what the account did just before.

    Each account's history is cut into buckets of ``within_ms`` and every row is
    also placed in the next bucket, where later rows see it; no account is
    sorted in one task.  What a span of time holds is the difference of two running
    counts, so a row's cost doesn't depend on how busy its account is.
    """
    rows = atm.with_fraud_score(atm.one_per_message(large.select("msg_seq", "account_id", "ts_ms", "amount")))
    placed = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")).withColumns({
        "bucket": bucket_of(F.col("ts_ms"), within_ms) + F.col("ahead"),
        "at": offset_in_window(F.col("ts_ms"), within_ms) - F.col("ahead") * within_ms,
    })
    before = Window.partitionBy("account_id", "bucket").orderBy("at")
    risky = F.col("fraud_score") > atm.RISK_SCORE

    def in_last(span_ms: int, count: Column) -> Column:
        earlier, too_early = (before.rangeBetween(Window.unboundedPreceding, end) for end in (-1, -span_ms - 1))
        return count.over(earlier) - count.over(too_early)

    features = placed.withColumns({
        "risky": risky.cast("double"),
        "recent": F.least(in_last(recent_ms, F.count(F.lit(1))), F.lit(5)).cast("double"),
        "recent_risky": (in_last(within_ms, F.count_if(risky)) > 0).cast("double"),
    }).where("ahead = 0")
    return features.withColumns({
        "risky_pair": F.col("risky") * F.col("recent_risky"),
        "busy": (F.col("recent") >= atm.WINDOW_MIN_COUNT - 1).cast("double"),
    }).select("msg_seq", "ts_ms", *FEATURES)


def first_half(rows: DataFrame) -> Column:
    """Condition for the first half of ``rows`` in ``(ts_ms, msg_seq)`` order, rounded down.

    The middle is found by minute, then millisecond, then block of messages, so no
    burst is sorted in one task.
    """
    ts_ms, seq = F.col("ts_ms"), F.col("msg_seq")
    block = F.call_function("div", seq, F.lit(BLOCK).cast("bigint"))
    found = values_at(rows, rows.count() // 2, [bucket_of(ts_ms, 60_000), ts_ms, block, seq])
    if found is None:
        return F.lit(False)
    return (ts_ms < found[1]) | ((ts_ms == found[1]) & (seq < found[3]))


def labelled(rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """``rows`` with ``label``: 1 for withdrawals behind an alert that ``transactions`` give.

    To train, give only the transactions of the training time: an alert that a later
    withdrawal completes is not known yet.
    """
    behind = atm.alert_evidence(transactions).select("msg_seq", F.lit(1).alias("label")).distinct()
    return rows.join(behind, "msg_seq", "left").withColumn("label", F.coalesce("label", F.lit(0)))


def train(rows: DataFrame) -> PipelineModel | None:
    """A logistic regression on the features; None without withdrawals of both labels."""
    if rows.select("label").distinct().count() < 2:
        return None
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.001)]
    return Pipeline(stages=steps).fit(rows)


def score(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score`` from 0 to 1; without a model, the built-in fraud score."""
    if model is None:
        return rows.withColumn("score", F.col("fraud_score"))
    return model.transform(rows).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
