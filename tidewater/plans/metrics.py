"""Operator metric roll-ups over a tables folder holding ``metric_samples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import metrics as M
from tidewater.sources.tables import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per operator of each job with its six load figures."""
    return M.report(_samples(spark, tables_dir))


def metrics_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, mean and maximum of each operator metric over subtasks."""
    return M.rollup(_samples(spark, tables_dir))


def metrics_subtask_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator metric's current per-subtask values in subtask order."""
    return M.subtask_values(_samples(spark, tables_dir))


def metrics_operator_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operator report for every 15-second poll."""
    return M.timeline(_samples(spark, tables_dir))


def metrics_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each operator was the busiest of its job."""
    return M.bottlenecks(_samples(spark, tables_dir))
