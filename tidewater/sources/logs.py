"""Raw text logs as ``(log_file, line_no, line)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of the log files under ``path``, numbered from 1.

    A large file is read by many tasks, each a range of its bytes.  Row ids ascend
    within a range, so a line's number is its place there plus the number of lines in
    the ranges before; only one small row per range is needed for that.  The log is
    read twice, the first time to count.  Lines end at a line feed, and a final one does not
    start another line.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("path", "range").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    ranges = ranges.select("path", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(ranges, ["path", "range"]).select(
        F.url_decode(F.regexp_extract("path", r"([^/]+)$", 1)).alias("log_file"),
        (F.col("id") + F.col("shift")).alias("line_no"),
        "line",
    )
