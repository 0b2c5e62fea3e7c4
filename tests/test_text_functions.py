"""Exact number rendering against Python's decimal arithmetic."""

from __future__ import annotations

import decimal
import random

from pyspark.sql import functions as F

from tidewater.functions import text


def _half_up(x: float, digits: int) -> str:
    return str(decimal.Decimal(x).quantize(decimal.Decimal(1).scaleb(-digits), rounding=decimal.ROUND_HALF_UP))


def test_rounding_and_shortest_text_match_python(spark):
    rng = random.Random(7)
    values = [22.125, 22.135, 0.945, 1.005, 0.03125, 12345678.9, 0.0001, 1e-5, 1e7, 1e16, 1.5e16, -22.125, 21.5, 20.0]
    values += [round(rng.uniform(0, 100), rng.randint(1, 6)) for _ in range(500)]
    values += [rng.randint(0, 8000) / 8 for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(
        "x",
        text.fixed_half_up(F.col("x"), 2).alias("half_up"),
        text.fixed_half_even(F.col("x"), 4).alias("half_even"),
        text.python_float_text(F.col("x")).alias("shortest"),
        text.round_half_even(F.col("x"), 4).alias("rounded"),
    ).collect()
    for r in rows:
        assert r.half_up == _half_up(r.x, 2), r.x
        assert r.half_even == "%.4f" % r.x, r.x
        assert r.shortest == repr(r.x), r.x
        assert r.rounded == round(r.x, 4), r.x


def test_special_values(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (float("nan"),)], "x double")
    rows = df.select(text.python_float_text(F.col("x")).alias("s"), text.fixed_half_up(F.col("x"), 2).alias("j")).collect()
    assert [r.s for r in rows] == ["inf", "-inf", "nan"]
    assert [r.j for r in rows] == ["Infinity", "-Infinity", "NaN"]


def test_checksum_example(spark):
    df = spark.createDataFrame([('{"moteId":1,"temp":22.50,"ts":1704067200000}',)], "s string")
    assert df.select(text.with_checksum(F.col("s"))).first()[0].endswith(" | hash:38220")
