"""Plan-shaping helpers for parse-heavy projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Keep later filters from re-evaluating the expressions that built ``df``.

    Catalyst pushes a filter below a projection by substituting the
    projected expressions into the predicate.  For a parse of raw text that
    copies the whole parse into the filter.  Emitting the columns through a
    one-row generator makes them new attributes, so a filter on them stays
    above and reads the values already computed.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
