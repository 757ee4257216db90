"""Reading-time parsing: the text or number in a payload to a UTC instant.

Formats accepted (the rules of the readings table):

* ISO 8601 date-time with ``Z`` or ``+hh:mm`` / ``-hh:mm``: that instant;
* ISO 8601 date-time without an offset: read as UTC;
* a JSON number: seconds since 1970-01-01 UTC, fractions kept to the microsecond;
* anything else: no instant.

Fractions of a second are kept to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorfeed.functions import json_values as jv

# Date and time of day, optionally with seconds and a fraction.
_ISO_DATE_TIME = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
ISO_WITH_OFFSET = rf"^{_ISO_DATE_TIME}(Z|[+-]\d{{2}}:\d{{2}})$"
ISO_WITHOUT_OFFSET = rf"^{_ISO_DATE_TIME}$"

KIND_OFFSET = "offset"
KIND_LOCAL = "local"
KIND_EPOCH = "epoch"
KIND_INVALID = "invalid"
KIND_MISSING = "missing"


def text_to_instant(text: Column) -> Column:
    """Instant of ISO 8601 text; text without an offset is UTC; else NULL."""
    return (
        F.when(text.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(text))
        .when(text.rlike(ISO_WITHOUT_OFFSET), F.try_to_timestamp(F.concat(text, F.lit("Z"))))
    )


def epoch_to_instant(seconds: Column) -> Column:
    """Instant from epoch seconds held as DECIMAL(38,6); NULL when out of range."""
    micros = F.try_multiply(seconds, F.lit(1_000_000)).cast("decimal(38,0)")
    return F.when(
        micros.between(-62135596800000000, 253402300799999999),
        F.timestamp_micros(micros.cast("long")),
    )


def event_time_kind(v: Column) -> Column:
    """Format class of a timestamp value held as a variant; a date or time that does not exist is invalid."""
    return (
        F.when(v.isNull(), F.lit(KIND_MISSING))
        .when(variant_to_instant(v).isNull(), F.lit(KIND_INVALID))
        .when(jv.is_number(v), F.lit(KIND_EPOCH))
        .when(jv.as_string(v).rlike(ISO_WITH_OFFSET), F.lit(KIND_OFFSET))
        .when(jv.as_string(v).rlike(ISO_WITHOUT_OFFSET), F.lit(KIND_LOCAL))
        .otherwise(F.lit(KIND_INVALID))
    )


def event_time_text(v: Column) -> Column:
    """The timestamp value as text; NULL when the key is absent or null."""
    return jv.as_text(v)


def variant_to_instant(v: Column) -> Column:
    """Instant of a timestamp value held as a variant (text or epoch number)."""
    return F.when(
        jv.is_number(v), epoch_to_instant(F.try_variant_get(v, "$", "decimal(38,6)"))
    ).otherwise(text_to_instant(jv.as_string(v)))
