"""Typed fields of flat JSON messages, read with Spark's variant type.

A message must be exactly one JSON object.  The parser ignores text after a
complete value, so the text is parsed inside ``[...]``, where trailing text is a
syntax error unless it closes the array itself; a text with a ``]`` must also
parse inside an object.  The array must hold a single element, an object.  Duplicate keys keep their
last value (``spark.sql.variant.allowDuplicateKeys``).

Field rules:

* text: a JSON string (trimmed of spaces), or the JSON text of a number or
  boolean; null or absent gives null; an array or object is a bad field;
* integer: a JSON integer, or a string of an optional sign and digits, within
  the type's range; absent gives the default; anything else is invalid;
* flag: true only for JSON ``true`` or a string equal to ``true`` ignoring case
  and surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import numbers

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def allow_duplicate_keys(df: DataFrame) -> None:
    """JSON objects with a repeated key keep the last value instead of failing to parse."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(value: Column) -> Column:
    """The message as a variant object, or null when it is not exactly one JSON object."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"m":'), value, F.lit("}")))
    single = F.coalesce(F.size(items) == 1, F.lit(False)) & (~value.contains("]") | member.isNotNull())
    return F.when(single & value.rlike(r"^[ \t\n\r]*\{"), F.get(items, 0))


def field(obj: Column, key: str) -> Column:
    """The variant value of ``key``; SQL null when absent."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def kind_of(f: Column) -> Column:
    """The JSON type of a variant value (``STRING``, ``BIGINT``, ``ARRAY<...>``, ``VOID``...)."""
    return F.schema_of_variant(f)


def _is_container(kind: Column) -> Column:
    return kind.startswith("ARRAY") | kind.startswith("OBJECT")


def number_text(value: Column, key: str) -> Column:
    """A number exactly as the message writes it (``1.50``, ``1e3``): members that
    are numbers are put in quotes before the message is parsed again."""
    quoted = F.regexp_replace(value, r'("(?:[^"\\]|\\.)*"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    return F.try_variant_get(F.try_parse_json(quoted), f"$.{key}", "string")


def text_value(f: Column, kind: Column, value: Column, key: str) -> Column:
    return (
        F.when(f.isNull() | F.is_variant_null(f), F.lit(None).cast("string"))
        .when(kind == "STRING", F.trim(F.try_variant_get(f, "$", "string")))
        .when(_is_container(kind), F.lit(None).cast("string"))
        .when(kind == "BOOLEAN", F.try_variant_get(f, "$", "string"))
        .otherwise(F.coalesce(number_text(value, key), F.try_variant_get(f, "$", "string")))
    )


def text_is_bad(f: Column, kind: Column) -> Column:
    return F.coalesce(f.isNotNull() & ~F.is_variant_null(f) & _is_container(kind), F.lit(False))


def integer_value(f: Column, kind: Column, type_name: str, default: int) -> Column:
    """Integer value, ``default`` when absent, null when invalid."""
    return (
        F.when(f.isNull(), F.lit(default).cast(type_name))
        .when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(f, "$", type_name))
        .when(kind == "STRING", numbers.parse_integer(F.try_variant_get(f, "$", "string"), type_name))
    )


def flag_value(f: Column, kind: Column) -> Column:
    return F.coalesce(
        F.when(kind == "BOOLEAN", F.try_variant_get(f, "$", "boolean")).when(
            kind == "STRING", F.lower(F.trim(F.try_variant_get(f, "$", "string"))) == "true"
        ),
        F.lit(False),
    )
