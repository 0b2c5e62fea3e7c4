"""Exact number-to-text rendering and message checksums.

Three roundings appear in the message formats and they disagree on ties:

* half-even on the exact binary value (``%.4f`` in C or Python): Spark's
  ``format_number`` rounds this way, correctly, for doubles;
* half-up on the exact binary value: equal to half-even except on exact ties,
  which are detected below and rounded in decimal arithmetic;
* half-up on the shortest decimal text (Java's ``%.2f``): ``format_string``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _plain(col: Column) -> Column:
    """Drop the grouping commas that ``format_number`` inserts."""
    return F.regexp_replace(col, ",", "")


def fixed_half_even(x: Column, digits: int) -> Column:
    """``x`` with exactly ``digits`` decimals, ties to even on the exact double.

    Infinities and NaN render as Java does (``Infinity``, ``-Infinity``, ``NaN``).
    """
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == _INF, F.lit("Infinity"))
        .when(x == -_INF, F.lit("-Infinity"))
        .otherwise(_plain(F.format_number(x, digits)))
    )


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` places as Python's ``round`` does."""
    finite = ~F.isnan(x) & (F.abs(x) != _INF)
    return F.when(finite, _plain(F.format_number(x, digits)).cast("double")).otherwise(x)


def fixed_half_up(x: Column, digits: int) -> Column:
    """``x`` with exactly ``digits`` decimals, halves away from zero on the exact double.

    Only an exact tie can differ from half-even.  The value rounded to one
    more place (correctly, by ``format_number``) ends in 5 and is a dyadic
    fraction that reads back to ``x`` exactly in that case, so only then is
    the tie resolved with decimal arithmetic.
    """
    finer = _plain(F.format_number(x, digits + 1))
    finer_digits = F.regexp_replace(finer, "[^0-9]", "")
    dyadic = (finer_digits.cast("decimal(38,0)") % F.lit(5 ** (digits + 1))) == 0
    tie = finer_digits.endswith("5") & dyadic & (finer.cast("double") == x)
    tie_text = F.round(finer.cast(f"decimal(38,{digits + 1})"), digits).cast(f"decimal(38,{digits})").cast("string")
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == _INF, F.lit("Infinity"))
        .when(x == -_INF, F.lit("-Infinity"))
        .when(tie, tie_text)
        .otherwise(_plain(F.format_number(x, digits)))
    )


def java_double_text(x: Column) -> Column:
    """Java's ``Double.toString``: plain from 10^-3 to 10^7, else ``1.2345E7``."""
    return x.cast("string")


def python_float_text(x: Column) -> Column:
    """Shortest text that reads back to the same double, as Python's ``repr``.

    Java's shortest digits are reused: its plain form (10^-3 to 10^7) is
    already Python's; Python also writes plain text from 10^-4 up to 10^16,
    obtained through an exact decimal of those digits, and ``1e-05`` /
    ``1.5e+16`` outside; infinities and NaN are ``inf``, ``-inf`` and ``nan``.
    """
    s = x.cast("string")
    magnitude = F.abs(x)
    as_decimal = F.regexp_replace(x.cast("decimal(38,20)").cast("string"), "0+\\z", "")
    plain = F.regexp_replace(as_decimal, "\\.\\z", ".0")
    pat = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    stripped = F.regexp_replace(F.concat(F.regexp_extract(s, pat, 2), F.regexp_extract(s, pat, 3)), "0+\\z", "")
    exp = F.regexp_extract(s, pat, 4).cast("int")
    scientific = F.concat(
        F.regexp_extract(s, pat, 1),
        F.substr(stripped, F.lit(1), F.lit(1)),
        F.when(F.length(stripped) > 1, F.concat(F.lit("."), F.substr(stripped, F.lit(2), F.lit(400)))).otherwise(
            F.lit("")
        ),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == _INF, F.lit("inf"))
        .when(x == -_INF, F.lit("-inf"))
        .when(~s.contains("E"), s)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), plain)
        .otherwise(scientific)
    )


def char_code_sum(s: Column) -> Column:
    """Sum of the character codes of a string."""
    return F.aggregate(
        F.transform(F.split(s, ""), lambda c: F.ascii(c).cast("bigint")),
        F.lit(0).cast("bigint"),
        lambda acc, c: acc + c,
    )


def with_checksum(text: Column, factor: int = 13) -> Column:
    """Append `` | hash:<factor * sum of character codes>`` to a message."""
    return F.concat(text, F.lit(" | hash:"), (F.lit(factor) * char_code_sum(text)).cast("string"))
