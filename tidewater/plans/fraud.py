"""ATM fraud jobs over a tables folder holding ``atm_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import atm
from tidewater.plans.sinks import land_parsed, run_folder, sink_path, write_table
from tidewater.sources.feeds import ATM_FEED, one_per_message, read_feed


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir, ATM_FEED)


def _large(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large accepted transactions; copies are still present."""
    return atm.large_transactions(atm.accepted(atm.parse_transactions(_feed(spark, tables_dir))))


def atm_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions, one per message; lines that do not parse are left out."""
    return atm.ingest(_feed(spark, tables_dir))


def atm_ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse, with the reason, written to a quarantine table."""
    rejects = atm.ingest_rejects(_feed(spark, tables_dir))
    return write_table(rejects, sink_path(run_folder(spark, "atm_ingest_rejects"), "quarantine"))


def atm_high_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted transactions of 1000 or more."""
    return one_per_message(_large(spark, tables_dir))


def atm_fraud_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large transactions with the built-in fraud score."""
    return atm.with_fraud_score(one_per_message(_large(spark, tables_dir)))


def atm_model_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large transactions scored by a batch model (here the built-in formula in pandas)."""
    return atm.with_model_score(one_per_message(_large(spark, tables_dir)), atm.builtin_batch_scorer)


def atm_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a model on the first half of the large withdrawals, save it, and score the later ones."""
    from tidewater.operators import fraud_model

    folder = run_folder(spark, "atm_fraud_model")
    transactions, _ = land_parsed(atm.parse_transactions(_feed(spark, tables_dir)), sink_path(folder, "parsed"))
    large = atm.large_transactions(transactions)
    rows = write_table(fraud_model.with_recent_activity(large), sink_path(folder, "features"))
    past = fraud_model.first_half(rows)
    known = write_table(fraud_model.labelled(rows.where(past), large.where(past)), sink_path(folder, "training"))
    model = fraud_model.train(known)
    if model is not None:
        model.save(sink_path(folder, "model"))
    later = fraud_model.labelled(rows.where(~past), large)
    return fraud_model.score(later, model).select("msg_seq", "label", "score")


def atm_risk_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two adjacent high-risk large withdrawals of an account less than a minute apart."""
    return atm.risk_sequence(atm.with_fraud_score(_large(spark, tables_dir)))


def atm_location_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two consecutive large withdrawals of an account in different cities less than a minute apart."""
    return atm.location_hops(_large(spark, tables_dir))


def atm_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with three or more withdrawals above 1000 in one 30-second window."""
    return atm.window_alerts(atm.accepted(atm.parse_transactions(_feed(spark, tables_dir))))


def atm_heuristic_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawals above 1000 in a busy (3+) window whose total exceeds 5000."""
    return atm.heuristic_flags(atm.accepted(atm.parse_transactions(_feed(spark, tables_dir))))


def atm_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole fraud job: parse once into typed rows and a quarantine, then one
    feed of sequence and window alerts written to the alert sink."""
    folder = run_folder(spark, "atm_fraud_alerts")
    transactions, _ = land_parsed(atm.parse_transactions(_feed(spark, tables_dir)), sink_path(folder, "parsed"))
    scored = atm.with_fraud_score(atm.large_transactions(transactions))
    alerts = atm.alert_feed(atm.risk_sequence(scored), atm.window_alerts(transactions))
    return write_table(alerts, sink_path(folder, "alerts"))


def atm_alert_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The withdrawals behind each fraud alert, for an analyst's review; lines are parsed once."""
    folder = run_folder(spark, "atm_alert_evidence")
    transactions, _ = land_parsed(atm.parse_transactions(_feed(spark, tables_dir)), sink_path(folder, "parsed"))
    return atm.alert_evidence(transactions)


def atm_compromise_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cash machine, how many of its accounts had fraud alerts only after they used it."""
    folder = run_folder(spark, "atm_compromise_points")
    transactions, _ = land_parsed(atm.parse_transactions(_feed(spark, tables_dir)), sink_path(folder, "parsed"))
    return atm.compromise_points(transactions)


def atm_alert_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late messages change in the live job's alerts, for a correction run after the day's end."""
    from tidewater.plans.streams import fraud_alerts_of_stream

    folder = run_folder(spark, "atm_alert_corrections")
    live = fraud_alerts_of_stream(spark, tables_dir, sink_path(folder, "live"))
    transactions, _ = land_parsed(atm.parse_transactions(_feed(spark, tables_dir)), sink_path(folder, "parsed"))
    sequences = atm.risk_sequence(atm.with_fraud_score(atm.large_transactions(transactions)))
    return atm.alert_corrections(live.sequence_alerts(), live.window_alerts(), sequences, atm.window_alerts(transactions))


def atm_account_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, how many alerts of each kind and the first and last alert time."""
    return atm.account_alert_summary(atm_fraud_alerts(spark, tables_dir))


def atm_late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large transactions that a streaming run with a 5-second bound ignores as late."""
    return atm.late_transactions(_large(spark, tables_dir))
