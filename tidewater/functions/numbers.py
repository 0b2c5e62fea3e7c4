"""Number grammars for raw text fields.

Spark's ``try_cast`` is more lenient than the producers' parsers: it trims
spaces and accepts ``inf``, ``1d`` or ``1.5f``.  Each grammar below is checked
with ``rlike`` first, so only text the format allows reaches the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits.
INTEGER = r"^[+-]?[0-9]+\z"

# Optional sign, digits with optional point and fraction (or a leading point),
# optional exponent.
_DECIMAL_BODY = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL = r"^[+-]?" + _DECIMAL_BODY + r"\z"

# Decimal number or the case-sensitive words NaN and Infinity, with optional sign.
DECIMAL_OR_SPECIAL = r"^[+-]?(?:" + _DECIMAL_BODY + r"|NaN|Infinity)\z"

# Decimal number or nan / inf / infinity in any case, with optional sign.
DECIMAL_OR_SPECIAL_ANY_CASE = r"^[+-]?(?:" + _DECIMAL_BODY + r"|(?i:nan|inf|infinity))\z"

# Characters at or below U+0020: spaces and control characters.
_EDGE_CONTROL = "".join(map(chr, range(0x21)))


def strip_control(col: Column) -> Column:
    """Remove spaces and control characters from both ends."""
    return F.btrim(col, F.lit(_EDGE_CONTROL))


def parse_integer(col: Column, type_name: str = "bigint") -> Column:
    """Sign and digits within the type's range, else null."""
    return F.when(col.rlike(INTEGER), col.try_cast(type_name))


def parse_double(col: Column, pattern: str = DECIMAL_OR_SPECIAL) -> Column:
    """A number matching ``pattern`` as a double, else null.

    Spark's cast reads the sign of NaN and the words Infinity/inf in any case,
    so the grammar alone decides what is accepted.
    """
    return F.when(col.rlike(pattern), col.try_cast("double"))


def is_finite(col: Column) -> Column:
    """True for numbers that are neither NaN nor infinite."""
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def parse_double_any_case(col: Column) -> Column:
    """Decimal number, or nan / inf / infinity in any case with optional sign."""
    signless_nan = F.lower(F.regexp_replace(col, r"^[+-]", "")) == "nan"
    return F.when(col.rlike(DECIMAL_OR_SPECIAL_ANY_CASE), F.when(signless_nan, F.lit(float("nan"))).otherwise(
        col.try_cast("double")
    ))


def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, derived from the Unicode database."""
    import sys
    import unicodedata

    source, target = [], []
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        value = unicodedata.decimal(char, None)
        if value is not None and code > 0x7F:
            source.append(char)
            target.append(str(value))
    return "".join(source), "".join(target)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_map()


def to_ascii_digits(col: Column) -> Column:
    """Replace decimal digits of every script by their ASCII digit."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def parse_any_script_digits(col: Column, type_name: str = "int") -> Column:
    """Text made only of decimal digits of any script, as a number; else null."""
    ascii_digits = to_ascii_digits(col)
    return F.when(col.rlike(r"^\p{Nd}+\z") & ascii_digits.rlike(r"^[0-9]+\z"), ascii_digits.try_cast(type_name))


def parse_signed_any_script_integer(col: Column, type_name: str = "int") -> Column:
    """Optional sign and decimal digits of any script, as a number; else null."""
    return F.when(col.rlike(r"^[+-]?\p{Nd}+\z"), to_ascii_digits(col).try_cast(type_name))
