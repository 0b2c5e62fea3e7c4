"""Positions and running totals in an order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 100_000  # message numbers per block where rows of one time are ranked


def with_total_before(rows: DataFrame, keys: list[str], bucket: Column, order: list[str], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows of the same ``keys`` that come earlier in ``order``.

    ``bucket`` must not fall along ``order``.  Rows are sorted within a bucket only; what earlier
    buckets hold is a running sum over one row per bucket.  Rows must differ in ``order``.
    """
    placed = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy(*keys, "_bucket").agg(F.sum(amount).alias("_held"))
    buckets = buckets.select(*keys, "_bucket", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("_within", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    total = (F.col("_earlier") + F.col("_within")).alias(out)
    return within.join(buckets, [*keys, "_bucket"]).select(*rows.columns, total)


def with_rank(rows: DataFrame, keys: list[str], out: str = "rank") -> DataFrame:
    """Add ``out``: the row's place from 0 by ``msg_seq`` among the rows of the same ``keys``.

    Message numbers are ranked in blocks, so a key that holds a large share of all rows,
    such as one time that many messages claim, is spread over tasks.
    """
    blocks = rows.withColumn("_block", F.call_function("div", F.col("msg_seq"), F.lit(BLOCK).cast("bigint")))
    sizes = blocks.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*keys, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    place = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy("msg_seq")) - 1
    numbered = blocks.withColumn("_place", place).join(sizes, [*keys, "_block"])
    return numbered.select(*rows.columns, (F.col("_earlier") + F.col("_place")).alias(out))


def values_at(rows: DataFrame, position: int, steps: list[Column]) -> list[int] | None:
    """The values of ``steps`` in the row at ``position`` (from 0), ordered by ``steps``; None beyond the end.

    Each step is counted only among rows that share the values found for the steps before it.
    With coarse steps first, no table of counts is large.
    """
    found: list[int] = []
    for step in steps:
        counts = rows.groupBy(step.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        upto = F.sum("n").over(Window.orderBy("value"))
        held = counts.withColumn("upto", upto).where(F.col("upto") > position).orderBy("value").first()
        if held is None:
            return None
        found.append(held["value"])
        position -= held["upto"] - held["n"]
        rows = rows.where(step == held["value"])
    return found
