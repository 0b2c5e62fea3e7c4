"""ATM withdrawal fraud: ingest, scoring, sequence matching and window alerts.

Transactions travel as comma-separated text
``transaction_id,account_id,ts_ms,amount,location,atm_id``.  Only withdrawals
of 1000 or more ("large") reach the fraud checks:

* the **risk sequence** alerts on two adjacent large withdrawals of one
  account, both scored above 0.9, less than a minute apart;
* the **window alert** fires when an account makes three or more withdrawals
  above 1000 in one 30-second tumbling window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from tidewater.functions import numbers, text
from tidewater.functions.plan import computed_once
from tidewater.functions.timecols import bucket_of, offset_in_window, shifted_ms, to_timestamp_ms, window_end_ms, window_start_ms
from tidewater.operators.lateness import with_max_before
from tidewater.sources.feeds import one_per_message, one_per_message_within

TRANSACTION_FIELDS = ("transaction_id", "account_id", "ts_ms", "amount", "location", "atm_id")
TRANSACTION_COLUMNS = ("msg_seq", "arrival_ts") + TRANSACTION_FIELDS

LARGE_AMOUNT = 1000.0          # large withdrawals: amount >= this (inclusive)
WINDOW_AMOUNT = 1000.0         # window alerts count amounts > this (exclusive)
WINDOW_MS = 30_000
WINDOW_MIN_COUNT = 3
HEURISTIC_MIN_TOTAL = 5000.0
RISK_SCORE = 0.9
RISK_WITHIN_MS = 60_000
LATENESS_MS = 5_000


# ---------------------------------------------------------------- ingest ---

def parse_transactions(feed: DataFrame) -> DataFrame:
    """Parse every line; ``reason`` is null for accepted lines.

    Trailing empty fields are dropped before counting (so a trailing comma
    does not make a sixth field); six fields are needed, extra ones ignored.
    Reasons, first that applies: ``too_few_fields``, ``bad_time``, ``bad_amount``.
    """
    split = feed.select(
        "msg_seq", "arrival_ts", "value", F.split(F.rtrim("value", F.lit(",")), ",", -1).alias("_fields")
    )
    fields = F.col("_fields")
    trimmed = split.select(
        "msg_seq", "arrival_ts", "value", F.coalesce(F.size(fields), F.lit(0)).alias("_n"),
        *[numbers.strip_control(F.get(fields, i)).alias(f"_f{i}") for i in range(6)],
    )
    ts_ms = numbers.parse_integer(F.col("_f2"), "bigint")
    amount = numbers.parse_double(F.col("_f3"), numbers.DECIMAL_OR_SPECIAL)
    reason = (
        F.when(F.col("_n") < 6, F.lit("too_few_fields"))
        .when(ts_ms.isNull(), F.lit("bad_time"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    parsed = trimmed.select(
        "msg_seq",
        "arrival_ts",
        "value",
        F.col("_f0").alias("transaction_id"),
        F.col("_f1").alias("account_id"),
        ts_ms.alias("ts_ms"),
        amount.alias("amount"),
        F.col("_f4").alias("location"),
        F.col("_f5").alias("atm_id"),
        reason.alias("reason"),
    )
    return computed_once(parsed)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("msg_seq", "value", "reason")


def ingest(feed: DataFrame) -> DataFrame:
    """Accepted transactions, one row per message."""
    return one_per_message(accepted(parse_transactions(feed)))


def ingest_rejects(feed: DataFrame) -> DataFrame:
    """Quarantine rows: lines that do not parse, with the reason."""
    return one_per_message(rejected(parse_transactions(feed)))


def is_large(amount: Column, threshold: float = LARGE_AMOUNT) -> Column:
    """``amount >= threshold``; NaN is not large (Spark orders NaN above all numbers)."""
    return (amount >= threshold) & ~F.isnan(amount)


def large_transactions(transactions: DataFrame, threshold: float = LARGE_AMOUNT) -> DataFrame:
    return transactions.filter(is_large(F.col("amount"), threshold))


# --------------------------------------------------------------- scoring ---

def fraud_score(amount: Column) -> Column:
    """Built-in model: ``(amount - 1000) / 4000`` clamped to [0, 1], rounded to 4 places
    half-even on the exact double (as Python's ``round``)."""
    raw = F.least(F.greatest((amount - F.lit(1000.0)) / F.lit(4000.0), F.lit(0.0)), F.lit(1.0))
    return text.round_half_even(raw, 4)


def with_fraud_score(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("fraud_score", fraud_score(F.col("amount")))


BatchScorer = Callable[[pd.Series, pd.Series], pd.Series]


def builtin_batch_scorer() -> BatchScorer:
    """The built-in formula as a pandas batch scorer (stand-in for an external model)."""

    def score(accounts: pd.Series, amounts: pd.Series) -> pd.Series:
        raw = ((amounts - 1000.0) / 4000.0).clip(lower=0.0, upper=1.0)
        return raw.round(4)

    return score


def _answers(scorer: BatchScorer, calls: list[tuple[pd.Series, pd.Series]], pool: ThreadPoolExecutor, timeout_s: float | None,
             retries: int) -> Iterator[pd.DataFrame]:
    """Each call's scores, made at the same time; calls that fail or take too long are made again, then given up."""
    waiting, scores = dict(enumerate(calls)), {}
    for _ in range(retries + 1):
        running = {number: pool.submit(scorer, *call) for number, call in waiting.items()}
        for number, answer in running.items():
            try:
                scores[number] = pd.Series(answer.result(timeout_s), dtype="float64").to_numpy()
                if len(scores[number]) != len(calls[number][0]):
                    raise ValueError("the model returned another number of scores than it was given rows")
                del waiting[number]
            except Exception:
                answer.cancel()
                scores.pop(number, None)
        if not waiting:
            break
    for number, (accounts, _) in enumerate(calls):
        answered = number in scores
        yield pd.DataFrame({"score": scores[number] if answered else [None] * len(accounts), "answered": answered})


def with_model_score(transactions: DataFrame, scorer_factory: Callable[[], BatchScorer], rows_per_call: int = 1000,
                     calls_at_once: int = 4, timeout_s: float | None = 30.0, retries: int = 2) -> DataFrame:
    """Score rows with a user model that takes account ids and amounts in batches.

    ``scorer_factory`` runs once per task (for example to open an HTTP client
    or load a model file) and returns a function from two pandas Series to a
    Series of scores.  A task keeps ``calls_at_once`` calls of ``rows_per_call`` rows in
    the air, so the function must allow threads.

    A call that raises an error or takes longer than ``timeout_s`` is repeated up to
    ``retries`` times.  After that its rows get the built-in score: a model that is down
    neither stops the job nor loses a row.  ``model_answered`` tells these rows apart.  A
    call that never returns keeps its thread, so clients should have time limits of their own.
    """

    @F.pandas_udf("score double, answered boolean")
    def model_score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        scorer, pool = scorer_factory(), ThreadPoolExecutor(calls_at_once)
        try:
            for accounts, amounts in batches:
                parts = [slice(at, at + rows_per_call) for at in range(0, len(accounts), rows_per_call)]
                found = []
                for at in range(0, len(parts), calls_at_once):
                    calls = [(accounts[part], amounts[part]) for part in parts[at : at + calls_at_once]]
                    found += _answers(scorer, calls, pool, timeout_s, retries)
                yield pd.concat(found, ignore_index=True) if found else pd.DataFrame({"score": [], "answered": []})
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    scored = transactions.withColumn("_model", model_score(F.col("account_id"), F.col("amount")))
    score = F.when(F.col("_model.answered"), F.col("_model.score")).otherwise(fraud_score(F.col("amount")))
    return scored.withColumns({"fraud_score": score, "model_answered": F.col("_model.answered")}).drop("_model")


# -------------------------------------------------------- risk sequences ---

def with_previous(transactions: DataFrame, columns: tuple[str, ...], within_ms: int, bucket_ms: int | None = None) -> DataFrame:
    """Add ``prev``: the account's transaction before each one, in ``(ts_ms, msg_seq)`` order.

    Keeps ``account_id`` and ``columns`` (``msg_seq`` and ``ts_ms`` among them),
    once per message.  A predecessor is always given if it is less than
    ``within_ms`` earlier; one farther away may be missing.

    An account's history is not sorted in one task: rows are split into time
    buckets per account (five times ``within_ms`` by default), and each row in
    the last ``within_ms`` of its bucket is also placed, marked as carried, in
    the next bucket.  The first row of a bucket then sees its predecessor
    whenever that predecessor is close enough to match; one scan and one
    shuffle, with about a fifth of the rows copied.
    """
    bucket_ms = max(bucket_ms or 5 * within_ms, within_ms)
    bucket = bucket_of(F.col("ts_ms"), bucket_ms)
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("carried"))
    carried = F.struct((bucket + 1).alias("bucket"), F.lit(True).alias("carried"))
    placements = F.when(
        offset_in_window(F.col("ts_ms"), bucket_ms) >= bucket_ms - within_ms, F.array(own, carried)
    ).otherwise(F.array(own))
    rows = transactions.select("account_id", *columns, F.inline(placements))
    order = Window.partitionBy("account_id", "bucket").orderBy("ts_ms", "msg_seq", "carried")
    return (
        rows
        # landing copies sit next to each other in this order; keep the first
        .withColumn("_copy", F.coalesce(
            (F.lag("msg_seq").over(order) == F.col("msg_seq")) & (F.lag("carried").over(order) == F.col("carried")),
            F.lit(False),
        ))
        .filter(~F.col("_copy"))
        .withColumn("prev", F.lag(F.struct(*columns)).over(order))
        .filter(~F.col("carried"))
        .drop("_copy", "carried", "bucket")
    )


def _sooner_than(within_ms: int) -> Column:
    """Whether a transaction came less than ``within_ms`` after the one before it."""
    return F.coalesce(F.try_subtract(F.col("ts_ms"), F.col("prev.ts_ms")) < within_ms, F.lit(False))


def risk_sequence(
    scored: DataFrame,
    min_score: float = RISK_SCORE,
    within_ms: int = RISK_WITHIN_MS,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Adjacent large transactions of one account, both scored above ``min_score``,
    the second less than ``within_ms`` after the first.

    Input: large transactions with ``fraud_score`` (copies allowed).  Order is
    ``(ts_ms, msg_seq)`` per account; matches overlap.  A low-score row between
    two high ones breaks the match.
    """
    row = ("msg_seq", "transaction_id", "ts_ms", "fraud_score")
    return risky_pairs(_pairs(with_previous(scored, row, within_ms, bucket_ms).filter(_sooner_than(within_ms)), row), min_score)


def _pairs(with_prev: DataFrame, row: tuple[str, ...]) -> DataFrame:
    """Each transaction beside the one before it: ``first_...`` and ``second_...`` columns."""
    return with_prev.select(
        "account_id",
        *[F.col(f"prev.{name}").alias(f"first_{name}") for name in row],
        *[F.col(name).alias(f"second_{name}") for name in row],
    )


def risky_pairs(pairs: DataFrame, min_score: float = RISK_SCORE) -> DataFrame:
    """Alerts for neighbouring transactions (see ``risk_sequence``) that both score above ``min_score``."""
    sides = [f"{side}_{name}" for side in ("first", "second") for name in ("msg_seq", "transaction_id", "ts_ms")]
    first, second = F.col("first_fraud_score"), F.col("second_fraud_score")
    return pairs.where((first > min_score) & (second > min_score)).select(
        "account_id", *sides[:3], first.alias("first_score"), *sides[3:], second.alias("second_score"),
        sequence_message(F.col("account_id"), first, second).alias("message"),
    )


def location_hops(large: DataFrame, within_ms: int = RISK_WITHIN_MS) -> DataFrame:
    """Adjacent large transactions of one account in different cities less than
    ``within_ms`` apart, a sign of a copied card.  Those without a city do not count."""
    row = ("msg_seq", "ts_ms", "location", "atm_id")
    placed = large.filter(F.col("location") != "")
    return hop_pairs(_pairs(with_previous(placed, row, within_ms).filter(_sooner_than(within_ms)), row))


def hop_pairs(pairs: DataFrame) -> DataFrame:
    """Hops among neighbouring transactions (see ``location_hops``)."""
    sides = [f"{side}_{name}" for side in ("first", "second") for name in ("msg_seq", "ts_ms", "location", "atm_id")]
    gap = (F.col("second_ts_ms") - F.col("first_ts_ms")).alias("gap_ms")
    return pairs.where("first_location <> second_location").select("account_id", *sides, gap)


def sequence_message(account: Column, first_score: Column, second_score: Column) -> Column:
    """``[CEP ALERT] Account <a> had 2 high-score transactions: <x:2>, <y:2>`` (Java ``%.2f``)."""
    return F.format_string(
        "[CEP ALERT] Account %s had 2 high-score transactions: %.2f, %.2f", account, first_score, second_score
    )


# --------------------------------------------------------- window alerts ---

HUGE_AMOUNT = 1e20  # from here on doubles are whole numbers far apart


def _exact_total(amount: Column, over: WindowSpec | None = None) -> Column:
    """Sum of amounts above 1000 in exact decimal, then as a double; Infinity dominates.

    Amounts below 10^20 and larger ones are added apart, since no decimal type
    spans both; the fraction of the small part cannot show in a total that has
    a large part.  Only totals of 10^38 or more are added as doubles.  With
    ``over``, the sum is taken over that window.
    """
    inf = float("inf")
    spread = (lambda c: c.over(over)) if over is not None else (lambda c: c)
    finite = numbers.is_finite(amount)
    usual = spread(F.try_sum(F.when(finite & (amount < HUGE_AMOUNT), amount.try_cast("decimal(38,13)"))))
    n_huge = spread(F.count(F.when(amount >= HUGE_AMOUNT, 1)))
    huge = spread(F.try_sum(F.when(finite & (amount >= HUGE_AMOUNT), amount.try_cast("decimal(38,0)"))))
    n_beyond = spread(F.count(F.when(finite & (amount >= 1e38), 1)))
    whole = F.try_add(huge, F.coalesce(F.round(usual), F.lit(0)).cast("decimal(38,0)"))
    return (
        F.when(spread(F.count(F.when(amount == inf, 1))) > 0, F.lit(inf))
        .when((n_huge == 0) & usual.isNotNull(), usual.cast("double"))
        .when((n_beyond == 0) & whole.isNotNull(), whole.cast("double"))
        .otherwise(spread(F.sum(amount)))
    )


def window_totals(
    transactions: DataFrame, window_ms: int = WINDOW_MS, min_amount: float = WINDOW_AMOUNT, event_window: Column | None = None
) -> DataFrame:
    """Per account and tumbling window: count and exact total of amounts above ``min_amount``.

    Copies are dropped inside the same hash partitioning the aggregate needs,
    so the rows are shuffled once, by (account, window) - a hot account is
    spread over its many windows.  On a stream without copies, ``event_window``
    is the watermarked window that tells Spark when a total is final.
    """
    keyed = transactions.filter((F.col("amount") > min_amount) & ~F.isnan("amount")).withColumn(
        "window_start_ms", window_start_ms(F.col("ts_ms"), window_ms)
    )
    keys = ["account_id", "window_start_ms"]
    if event_window is None:
        distinct = one_per_message_within(keyed.select("msg_seq", "amount", *keys), keys)
    else:
        distinct, keys = keyed, [*keys, event_window]
    return distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("alert_count"), _exact_total(F.col("amount")).alias("total")
    )


def window_message(account: Column, count: Column, total: Column) -> Column:
    """``[ALERT] Account: <a> | Count: <n>, Total: <total as Java prints a double>``."""
    return F.concat(
        F.lit("[ALERT] Account: "), account, F.lit(" | Count: "), count.cast("string"),
        F.lit(", Total: "), text.java_double_text(total),
    )


def window_alerts(
    transactions: DataFrame,
    window_ms: int = WINDOW_MS,
    min_amount: float = WINDOW_AMOUNT,
    min_count: int = WINDOW_MIN_COUNT,
    event_window: Column | None = None,
) -> DataFrame:
    """Windows in which an account made ``min_count`` or more withdrawals above ``min_amount``."""
    totals = window_totals(transactions, window_ms, min_amount, event_window).filter(F.col("alert_count") >= min_count)
    return totals.select(
        "account_id",
        to_timestamp_ms(F.col("window_start_ms")).alias("window_start"),
        to_timestamp_ms(shifted_ms(F.col("window_start_ms"), window_ms)).alias("window_end"),
        "alert_count",
        "total",
        window_message(F.col("account_id"), F.col("alert_count"), F.col("total")).alias("message"),
    )


def heuristic_flags(
    transactions: DataFrame,
    window_ms: int = WINDOW_MS,
    min_amount: float = WINDOW_AMOUNT,
    min_count: int = WINDOW_MIN_COUNT,
    min_total: float = HEURISTIC_MIN_TOTAL,
) -> DataFrame:
    """Single withdrawals above ``min_amount`` in a window with at least ``min_count``
    such withdrawals whose total exceeds ``min_total``."""
    keys = ["account_id", "window_start_ms"]
    keyed = transactions.filter((F.col("amount") > min_amount) & ~F.isnan("amount")).select(
        "msg_seq", "account_id", "transaction_id", "ts_ms", "amount",
        window_start_ms(F.col("ts_ms"), window_ms).alias("window_start_ms"),
    )
    distinct = one_per_message_within(keyed, keys)
    whole = Window.partitionBy(*keys)
    flagged = (
        distinct.withColumn("window_count", F.count(F.lit(1)).over(whole))
        .withColumn("window_total", _exact_total(F.col("amount"), whole))
        .filter((F.col("window_count") >= min_count) & (F.col("window_total") > min_total))
    )
    return flagged.select(
        "msg_seq", "account_id", "transaction_id", "ts_ms", "amount",
        to_timestamp_ms(F.col("window_start_ms")).alias("window_start"),
        "window_count", "window_total",
    )


# --------------------------------------------------------------- alerts ---

ALERT_COLUMNS = ("alert_type", "account_id", "alert_time", "message")


def alert_feed(sequence_alerts: DataFrame, window_alerts_df: DataFrame) -> DataFrame:
    """Both alert kinds in one feed (UNION ALL, no ordering or de-duplication)."""
    seq = sequence_alerts.select(
        F.lit("sequence").alias("alert_type"), "account_id",
        to_timestamp_ms(F.col("second_ts_ms")).alias("alert_time"), "message",
    )
    win = window_alerts_df.select(
        F.lit("window").alias("alert_type"), "account_id", F.col("window_end").alias("alert_time"), "message"
    )
    return seq.unionByName(win)


def alert_evidence(transactions: DataFrame, within_ms: int = RISK_WITHIN_MS, window_ms: int = WINDOW_MS) -> DataFrame:
    """One row per alert and withdrawal behind it.

    A sequence alert has its two withdrawals, a window alert every counted one.
    ``alert_msg_seq`` tells the alerts of a type apart: the first withdrawal of a
    sequence, or the lowest message of a window.
    """
    rows = one_per_message(transactions.select(*TRANSACTION_COLUMNS).drop("arrival_ts"))
    details = [F.col(c) for c in rows.columns if c != "account_id"]
    matches = risk_sequence(with_fraud_score(large_transactions(transactions)), within_ms=within_ms)
    parties = matches.select(
        F.col("first_msg_seq").alias("alert_msg_seq"), to_timestamp_ms(F.col("second_ts_ms")).alias("alert_time"),
        F.explode(F.array("first_msg_seq", "second_msg_seq")).alias("msg_seq"),
    )
    of_sequences = parties.join(rows, "msg_seq").select(
        F.lit("sequence").alias("alert_type"), "alert_msg_seq", "account_id", "alert_time", *details
    )
    start = window_start_ms(F.col("ts_ms"), window_ms)
    whole = Window.partitionBy("account_id", "_start")
    counted = rows.where((F.col("amount") > WINDOW_AMOUNT) & ~F.isnan("amount")).withColumn("_start", start)
    of_windows = (
        counted.withColumns({"_n": F.count(F.lit(1)).over(whole), "alert_msg_seq": F.min("msg_seq").over(whole)})
        .where(F.col("_n") >= WINDOW_MIN_COUNT)
        .select(
            F.lit("window").alias("alert_type"), "alert_msg_seq", "account_id",
            to_timestamp_ms(shifted_ms(F.col("_start"), window_ms)).alias("alert_time"), *details,
        )
    )
    return of_sequences.unionByName(of_windows)


def compromise_points(transactions: DataFrame) -> DataFrame:
    """Per cash machine: accounts that used it, and those whose fraud began only after they did.

    An account's fraud begins with the first withdrawal behind one of its alerts.  A machine with
    a high ``share`` may be one where cards are copied.  Transactions are reduced to the first use
    of a machine by an account before they are joined, so a busy account costs one row per machine.
    """
    used = transactions.where("atm_id <> ''").groupBy("atm_id", "account_id").agg(F.min("ts_ms").alias("first_use"))
    fraud = alert_evidence(large_transactions(transactions)).groupBy("account_id").agg(F.min("ts_ms").alias("fraud_from"))
    machines = used.join(fraud, "account_id", "left").groupBy("atm_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("first_use") < F.col("fraud_from")).alias("later_alerted")
    )
    return machines.withColumn("share", F.col("later_alerted") / F.col("accounts"))


def alert_corrections(live_sequences: DataFrame, live_windows: DataFrame, sequences: DataFrame, windows: DataFrame) -> DataFrame:
    """How the alerts of a live run differ from those of the complete data, one row per difference.

    Sequences are the same alert if both withdrawals are, windows if account and start are.
    ``correction`` is ``missed`` (only the complete data give it), ``withdrawn`` (only the live
    run does) or ``changed`` (the messages differ).
    """

    def told(found: DataFrame, windowed: DataFrame, message: str) -> DataFrame:
        in_sequence = found.select(
            F.lit("sequence").alias("alert_type"), "account_id", to_timestamp_ms(F.col("second_ts_ms")).alias("alert_time"),
            "first_msg_seq", "second_msg_seq", F.col("message").alias(message),
        )
        nothing = F.lit(None).cast("bigint")
        in_window = windowed.select(
            F.lit("window").alias("alert_type"), "account_id", F.col("window_end").alias("alert_time"),
            nothing.alias("first_msg_seq"), nothing.alias("second_msg_seq"), F.col("message").alias(message),
        )
        return in_sequence.unionByName(in_window)

    key = ["alert_type", "account_id", "alert_time", "first_msg_seq", "second_msg_seq"]
    both = told(live_sequences, live_windows, "live_message").unionByName(
        told(sequences, windows, "full_message"), allowMissingColumns=True
    )
    matched = both.groupBy(*key).agg(F.max("live_message").alias("live_message"), F.max("full_message").alias("full_message"))
    correction = F.when(F.col("live_message").isNull(), "missed").when(F.col("full_message").isNull(), "withdrawn").otherwise("changed")
    differs = ~F.col("live_message").eqNullSafe(F.col("full_message"))
    return matched.where(differs).select(correction.alias("correction"), *key, "live_message", "full_message")


def account_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per account: number of sequence and window alerts, first and last alert time."""
    return alerts.groupBy("account_id").agg(
        F.count(F.when(F.col("alert_type") == "sequence", 1)).alias("sequence_alerts"),
        F.count(F.when(F.col("alert_type") == "window", 1)).alias("window_alerts"),
        F.min("alert_time").alias("first_alert"),
        F.max("alert_time").alias("last_alert"),
    )


# -------------------------------------------------------------- lateness ---

def late_transactions(
    large: DataFrame, lateness_ms: int = LATENESS_MS, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Large transactions a streaming run ignores as late.

    ``max_seen_ms`` is the greatest ``ts_ms`` among large transactions that
    arrived earlier; a row is late for sequence matching when
    ``ts_ms < max_seen_ms - lateness`` and late for window alerts when its
    window ends at or before ``max_seen_ms - lateness``.
    """
    with_seen = with_max_before(large.select("msg_seq", "arrival_ts", "account_id", "ts_ms"), "ts_ms", "max_seen_ms")
    horizon = shifted_ms(F.col("max_seen_ms"), -lateness_ms)
    flagged = with_seen.select(
        "msg_seq", "account_id", "ts_ms", "max_seen_ms",
        F.coalesce(F.col("ts_ms") < horizon, F.lit(False)).alias("late_for_sequence"),
        F.coalesce(window_end_ms(F.col("ts_ms"), window_ms) <= horizon, F.lit(False)).alias("late_for_window"),
    )
    return one_per_message(flagged.filter(F.col("late_for_sequence") | F.col("late_for_window")))
