"""Typed access to JSON values held as Spark VARIANT.

A document is parsed once into variants.  Unlike a typed parse, a variant
keeps whether a key was present (a missing key gives SQL NULL, an explicit
JSON null gives a variant null) and the JSON kind of each value, so a number
can be told from a numeric-looking string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first three letters tell numbers from other kinds; decimals go on with their precision.
_NUMBER_KINDS = ["BIG", "INT", "SMA", "TIN", "DOU", "FLO", "DEC"]


def field(v: Column, path: str) -> Column:
    """Sub-value at a JSON path (``$.a.b``); SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def array_at(v: Column, path: str) -> Column:
    """Array of variants at a path; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def present(v: Column) -> Column:
    """True when the key existed, even with an explicit JSON null."""
    return v.isNotNull()


def kind(v: Column) -> Column:
    """JSON kind of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, OBJECT..."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return F.substring(kind(v), 1, 3).isin(*_NUMBER_KINDS)


# Strings JSON writers use for non-finite doubles, and the values they stand for.
NON_FINITE_TEXT = {"NaN": "NaN", "Infinity": "Infinity", "+Infinity": "Infinity", "-Infinity": "-Infinity",
                   "+INF": "Infinity", "-INF": "-Infinity"}


def as_double(v: Column) -> Column:
    """A JSON number as a double; other strings, booleans, nulls and objects give NULL.

    The strings that stand for non-finite doubles (``"NaN"``, ``"Infinity"``,
    ...) give those values, so a NaN written as text reads back as NaN.
    """
    text = as_string(v)
    special = F.lit(None).cast("double")
    for raw, val in NON_FINITE_TEXT.items():
        special = F.when(text == raw, F.lit(val).cast("double")).otherwise(special)
    return F.when(is_number(v), F.try_variant_get(v, "$", "double")).otherwise(special)


def as_string(v: Column) -> Column:
    """A JSON string's text; any other kind gives NULL."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """A value as text: strings unquoted, numbers and other kinds as their JSON text.

    This is how a JSON number station id becomes its text ("7").
    """
    return F.try_variant_get(v, "$", "string")
