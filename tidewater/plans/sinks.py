"""Writing job outputs to the run folder and reading them back.

A job that has a sink writes it once and returns the written table, so the
result is computed a single time and later reads do not replay the lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_dir
from tidewater.sources.feeds import one_per_message


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return it read back.

    The schema is known, so a table without rows, and so perhaps without files,
    reads back as an empty one.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return work_dir(spark, job)


def sink_path(folder: str, name: str) -> str:
    return os.path.join(folder, name)


def land_parsed(parsed: DataFrame, path: str, skipped: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Write parsed messages once each, split by outcome, and return (accepted, rejected).

    The raw text is kept only for rejected messages; the ``outcome=rejected``
    partition is the quarantine table.  Messages rejected for a reason in
    ``skipped`` are no errors and are left out.  Later branches read the typed rows
    back instead of parsing the feed again, and their lineage starts at this
    table.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    wanted = parsed.where(F.col("reason").isNull() | ~F.col("reason").isin(*skipped)) if skipped else parsed
    staged = one_per_message(wanted).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).withColumn(
        "outcome", outcome
    )
    staged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    landed = parsed.sparkSession.read.schema(staged.schema).parquet(path)
    accepted = landed.filter(F.col("outcome") == "accepted").drop("outcome", "value", "reason")
    rejected = landed.filter(F.col("outcome") == "rejected").select("msg_seq", "value", "reason")
    return accepted, rejected
