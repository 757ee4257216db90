"""Typing topic messages: payload bytes to the six-field reading.

Each message is one JSON object with case-sensitive keys ``station_id``,
``name``, ``latitude``, ``longitude``, ``temperature`` and ``timestamp``.
Parsing is permissive: a missing or mistyped field is NULL for that field only
(an integer temperature becomes a double, a JSON number station id becomes its
text, a string temperature is NULL, NaN stays NaN), and a payload that is not
a JSON object gives six NULLs while the row itself is kept.

Every payload is parsed exactly once by one ``from_json``; ``timestamp`` is
kept as a VARIANT so the reading time is typed by its JSON kind.  The
quarantine check, which must tell a non-object from an object with a bad key,
parses with numbers as VARIANT too, so that only non-objects are flagged as
corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfeed import schemas
from sensorfeed.functions import event_time as et
from sensorfeed.functions import json_values as jv
from sensorfeed.functions.keys import random_uuid, station_key

# Keys of a well-formed air-temperature payload.
EXPECTED_KEYS = ["station_id", "name", "latitude", "longitude", "temperature", "timestamp"]

QUARANTINE_REASONS = ["null_payload", "not_json", "bad_key", "bad_time", "bad_temperature"]


def payload_text(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Payload bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    keep = keep if keep is not None else ["partition", "offset"]
    text = F.make_valid_utf8(F.col("value").cast("string"))
    return messages.select(*keep, text.alias("value"))


def _doc(text: Column, schema: str) -> Column:
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": "_corrupt_record"})


def with_parsed_payload(messages: DataFrame, schema: str = schemas.MESSAGE_DOC_SCHEMA) -> DataFrame:
    """Add ``_doc`` (the parsed payload struct) and ``_text`` (payload text)."""
    text = F.make_valid_utf8(F.col("value").cast("string"))
    return messages.withColumn("_text", text).withColumn("_doc", _doc(F.col("_text"), schema))


def is_json_object(doc: Column, text: Column) -> Column:
    return text.isNotNull() & doc.isNotNull() & doc["_corrupt_record"].isNull()


def typed_fields(doc: Column, obj: Column) -> list[Column]:
    """The six typed fields of a parsed payload, NULL when it is not an object."""
    return [
        F.when(obj, doc["station_id"]).alias("station_id"),
        F.when(obj, doc["name"]).alias("name"),
        F.when(obj, jv.as_double(doc["latitude"])).alias("latitude"),
        F.when(obj, jv.as_double(doc["longitude"])).alias("longitude"),
        F.when(obj, jv.as_double(doc["temperature"])).alias("temperature"),
        F.when(obj, et.variant_to_instant(doc["timestamp"])).alias("timestamp"),
    ]


def parse_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each message typed by the fixed six-field schema; bad messages stay as NULL rows.

    A payload that is not a JSON object parses to NULL fields, so no object
    check is needed here.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    text = F.make_valid_utf8(F.col("value").cast("string"))
    doc = F.from_json(text, schemas.MESSAGE_TYPED_SCHEMA)
    d = messages.withColumn("_doc", doc)
    return d.select(
        *keep,
        *[F.col(f"_doc.{c}").alias(c) for c in ("station_id", "name", "latitude", "longitude", "temperature")],
        et.variant_to_instant(F.col("_doc.timestamp")).alias("timestamp"),
    )


def parse_event_time(messages: DataFrame) -> DataFrame:
    """Reading-time text of each message, its format class and the instant."""
    d = with_parsed_payload(messages)
    obj = is_json_object(F.col("_doc"), F.col("_text"))
    tsv = F.when(obj, F.col("_doc.timestamp"))
    return d.select(
        "partition", "offset",
        et.event_time_text(tsv).alias("ts_text"),
        et.event_time_kind(tsv).alias("kind"),
        et.variant_to_instant(tsv).alias("event_time"),
    )


def with_row_id(parsed: DataFrame) -> DataFrame:
    """Add ``id``, a fresh random version-4 UUID per row, first among the columns."""
    return parsed.select(random_uuid().alias("id"), *parsed.columns)


def classify_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed fields plus ``reason``: the first defect of a bad message, NULL when good.

    Reasons in order: ``null_payload`` (null or empty value), ``not_json``
    (not a JSON object), ``bad_key`` (station id absent, null or blank),
    ``bad_time`` (reading time missing or unreadable), ``bad_temperature``
    (absent, null, not a number, or NaN).
    """
    d = with_parsed_payload(messages)
    obj = is_json_object(F.col("_doc"), F.col("_text"))
    doc = F.col("_doc")
    kind = et.event_time_kind(doc["timestamp"])
    temp = jv.as_double(doc["temperature"])
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("null_payload"))
        .when(~obj, F.lit("not_json"))
        .when(F.coalesce(F.trim(doc["station_id"]), F.lit("")) == "", F.lit("bad_key"))
        .when(~kind.isin(et.KIND_OFFSET, et.KIND_LOCAL, et.KIND_EPOCH), F.lit("bad_time"))
        .when(temp.isNull() | F.isnan(temp), F.lit("bad_temperature"))
    )
    keep = keep if keep is not None else ["partition", "offset", "value"]
    return d.select(*keep, reason.alias("reason"), *typed_fields(doc, obj))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Per message: its quarantine reason (NULL when good) and the typed key fields."""
    return classify_messages(messages).select(
        "partition", "offset", "reason", "station_id", "temperature", "timestamp"
    )


def payload_key_drift(messages: DataFrame) -> DataFrame:
    """Per top-level payload key and UTC day of broker time: messages carrying it."""
    from sensorfeed.functions.timeparts import utc_date

    text = F.make_valid_utf8(F.col("value").cast("string"))
    keys = F.map_keys(F.from_json(text, "map<string,string>"))
    d = messages.select(utc_date(F.col("timestamp")).alias("day"), F.explode(keys).alias("json_key"))
    return (
        d.groupBy("day", "json_key")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select("day", "json_key", F.col("json_key").isin(*EXPECTED_KEYS).alias("expected"), "messages")
    )


def parse_rainfall(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rainfall messages typed as station id, millimetres and reading time."""
    d = with_parsed_payload(messages, schemas.RAINFALL_DOC_SCHEMA)
    obj = is_json_object(F.col("_doc"), F.col("_text"))
    doc = F.col("_doc")
    return d.select(
        *(keep or ["partition", "offset"]),
        F.when(obj, doc["station_id"]).alias("station_id"),
        F.when(obj, jv.as_double(doc["value"])).alias("rainfall_mm"),
        F.when(obj, et.variant_to_instant(doc["timestamp"])).alias("timestamp"),
    )


def keyed_readings(parsed: DataFrame) -> DataFrame:
    """Parsed rows with a station and a reading time, plus ``station`` (trimmed, upper-cased)."""
    from sensorfeed.functions.rows import keep_where

    return keep_where(parsed, F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "station", station_key(F.col("station_id"))
    )


def usable_temperature(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)

