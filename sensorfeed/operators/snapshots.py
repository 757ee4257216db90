"""Shaping poll responses into per-reading records.

A poll response body is one JSON snapshot: a station list under
``metadata.stations`` and timestamped reading lists under ``items``.  Only the
first item counts.  Each reading is matched to the *first* station of the same
snapshot whose id equals the reading's station id (case-sensitive, null equal
to null), so duplicate station entries never multiply rows and stations of
other snapshots never apply.

Everything here works inside one row: the body is parsed once into variants,
readings are joined to the stations of their own row, and the result is exploded
with ``inline``.  Only the ids leave the JVM for that join, which handles a batch of
snapshots at once and grows with readings plus stations.  No step shuffles, so
the plan is a single narrow stage that works the same on a table and on a stream.

The all-or-nothing rule: a snapshot yields no rows when any key the shaping
needs is missing (an explicit JSON null is present, except for ``location``),
or when its first reading has no station; see :func:`shape_snapshots`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfeed import schemas
from sensorfeed.functions import event_time as et
from sensorfeed.functions import json_values as jv
from sensorfeed.functions.keys import random_uuid, station_key
from sensorfeed.functions.rows import keep_where

MESSAGE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Rejection reasons, in the order they are checked.
REJECTION_REASONS = [
    "request_failed", "status", "not_json", "no_stations", "no_items", "no_readings",
    "no_timestamp", "bad_reading", "bad_station", "first_unmatched",
]


def successful_responses(responses: DataFrame) -> DataFrame:
    """Poll responses whose HTTP status is exactly 200; bodies are not inspected."""
    return responses.where(F.col("status") == 200)


def _fields(values: Column, **paths: str) -> Column:
    """Each variant of a list as a struct of its fields, so that what is made of a field takes it out once."""
    return F.transform(values, lambda v: F.struct(*[jv.field(v, path).alias(name) for name, path in paths.items()]))


def station_list(listed: Column) -> Column:
    """Typed structs of a snapshot's listed stations."""
    return F.transform(_fields(listed, id="$.id", name="$.name", latitude="$.location.latitude", longitude="$.location.longitude"),
                       _station)


def _readings(listed: Column) -> Column:
    return F.transform(_fields(listed, id="$.station_id", value="$.value"), _reading)


def _station(s: Column) -> Column:
    idv, namev, latv, lonv = s["id"], s["name"], s["latitude"], s["longitude"]
    return F.struct(
        idv.isNotNull().alias("has_id"),
        jv.as_text(idv).alias("id"),
        jv.as_string(namev).alias("name"),
        jv.as_double(latv).alias("latitude"),
        jv.as_double(lonv).alias("longitude"),
        (namev.isNotNull() & latv.isNotNull() & lonv.isNotNull()).alias("complete"),
        idv.alias("id_v"), namev.alias("name_v"), latv.alias("lat_v"), lonv.alias("lon_v"),
    )


def _reading(r: Column) -> Column:
    idv, valv = r["id"], r["value"]
    return F.struct(
        idv.isNotNull().alias("has_id"),
        valv.isNotNull().alias("has_value"),
        jv.as_text(idv).alias("station_id"),
        jv.as_double(valv).alias("temperature"),
        idv.alias("id_v"), valv.alias("value_v"),
    )


def parse_snapshot_documents(responses: DataFrame) -> DataFrame:
    """Parse each body once; add ``is_object``, ``stations``, ``items``, ``readings``, ``item_ts``.

    ``stations``/``items``/``readings`` are arrays of variants, NULL when the
    path is absent or not an array; ``item_ts`` is the variant of
    ``items[0].timestamp`` (SQL NULL when the key is absent).
    """
    doc = F.from_json(
        F.col("body"), schemas.SNAPSHOT_DOC_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"}
    )
    parsed = responses.withColumn("_doc", doc)
    is_object = (
        F.col("body").isNotNull() & F.col("_doc").isNotNull() & F.col("_doc._corrupt_record").isNull()
    )
    return (
        parsed.withColumn("is_object", is_object)
        .withColumn("stations", F.when(is_object, jv.array_at(F.col("_doc.metadata"), "$.stations")))
        .withColumn("items", F.when(is_object, jv.array_at(F.col("_doc.items"), "$")))
        .drop("_doc")
        .withColumn("_item0", F.get(F.col("items"), 0))
        .withColumn("readings", jv.array_at(F.col("_item0"), "$.readings"))
        .withColumn("item_ts", jv.field(F.col("_item0"), "$.timestamp"))
        .drop("_item0")
    )


def _match_key(station_id: Column) -> Column:
    """The id as text that also tells a null id, which equals other null ids, from an empty one."""
    return F.coalesce(F.concat(F.lit("="), station_id), F.lit(""))


def _first_matches():
    """A join of two list columns within each row, for a whole Arrow batch at once.

    Takes the keys of a snapshot's stations and of its readings.  Gives per reading ``m``, the position of the first station
    with an equal key (from 1; 0 when none), and ``carry``, that of the last reading up to it that has one.  Both sides are
    sorted by snapshot and key, so the work grows with readings plus stations.
    """
    @F.arrow_udf("m array<int>, carry array<int>")
    def join(stations: pa.Array, readings: pa.Array) -> pa.Array:
        known, asked = stations.flatten(), readings.flatten()
        sizes = [side.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for side in (stations, readings)]
        rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
        begins = [np.cumsum(n) - n for n in sizes]
        codes = pa.concat_arrays([known, asked]).dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)
        keys = np.concatenate(rows) * (len(codes) + 1) + codes
        usable = np.flatnonzero(codes[:len(known)] >= 0)
        first_keys, first = np.unique(keys[usable], return_index=True)
        station = usable[first]
        wanted = keys[len(known):]
        at = np.searchsorted(first_keys, wanted)
        found = at < len(first_keys)
        found[found] = first_keys[at[found]] == wanted[found]
        m = np.zeros(len(asked), dtype=np.int32)
        m[found] = station[at[found]] - begins[0][rows[1][found]] + 1
        # the last match so far is a running maximum of places; one that lies before the snapshot's first reading is none
        last = np.maximum.accumulate(np.where(found, np.arange(len(asked)), -1)) if len(asked) else np.zeros(0, dtype=int)
        carry = np.where(last >= begins[1][rows[1]], m[last], 0).astype(np.int32)
        ends = pa.array(np.append(0, np.cumsum(sizes[1])).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (m, carry)]
        return pa.StructArray.from_arrays(lists, ["m", "carry"])

    return join


def shape_snapshots(responses: DataFrame) -> DataFrame:
    """Per snapshot: typed station and reading arrays, match positions, validity flags.

    Added columns:

    * ``st``: stations as structs (``has_id``, ``id``, ``name``, ``latitude``,
      ``longitude``, ``complete``, raw variants);
    * ``rd``: readings as structs with ``m``, the 1-based position of the first
      station with an equal id (0 when none);
    * ``carry``: per reading, the station position it takes when unmatched
      readings borrow the previous match (0 before any match);
    * one boolean per rejection reason, ``lookup_ok`` (all rules but the
      first-reading one) and ``valid`` (all rules).
    """
    d = parse_snapshot_documents(responses)
    # before the join, so that the parsed lists need not pass through it
    d = (
        d.withColumn("no_stations", F.col("stations").isNull())
        .withColumn("no_items", F.coalesce(F.size("items") == 0, F.lit(True)))
        .withColumn("no_readings", F.coalesce(F.size("readings") == 0, F.lit(True)))
        .withColumn("no_timestamp", F.col("item_ts").isNull())
    )
    d = d.withColumn("st", station_list(F.col("stations"))).withColumn(
        "rd0", _readings(F.col("readings"))
    )
    d = d.withColumn("_no_id_pos", F.array_position(F.transform("st", lambda s: ~s["has_id"]), True))
    station_keys = F.transform("st", lambda s: F.when(s["has_id"], _match_key(s["id"])))
    reading_keys = F.transform("rd0", lambda r: _match_key(r["station_id"]))
    d = d.withColumn("_join", _first_matches()(station_keys, reading_keys))
    d = d.withColumn("rd", F.zip_with("rd0", "_join.m", lambda r, m: r.withField("m", m))).withColumn("carry", F.col("_join.carry"))
    k = F.col("_no_id_pos")
    scan_error = (k > 0) & F.exists("rd", lambda r: (r["m"] == 0) | (r["m"] > k))
    incomplete_match = F.exists(
        "rd", lambda r: (r["m"] > 0) & ~F.get(F.col("st"), r["m"] - 1)["complete"]
    )
    d = (
        d.withColumn("request_failed", F.col("status").isNull())
        .withColumn("status_bad", F.coalesce(F.col("status") != 200, F.lit(False)))
        .withColumn("not_json", ~F.coalesce(F.col("is_object"), F.lit(False)))
        .withColumn("bad_reading",
                    F.coalesce(F.exists("rd", lambda r: ~r["has_id"] | ~r["has_value"]), F.lit(False)))
        .withColumn("bad_station", F.coalesce(scan_error | incomplete_match, F.lit(False)))
        .withColumn("first_unmatched", F.coalesce(F.get(F.col("rd"), 0)["m"] == 0, F.lit(True)))
        .drop("rd0", "_join", "_no_id_pos")
    )
    structural = (
        F.col("request_failed") | F.col("status_bad") | F.col("not_json") | F.col("no_stations")
        | F.col("no_items") | F.col("no_readings") | F.col("no_timestamp") | F.col("bad_reading")
        | F.col("bad_station")
    )
    return d.withColumn("lookup_ok", ~structural).withColumn(
        "valid", ~structural & ~F.col("first_unmatched")
    )


def parse_snapshots(responses: DataFrame) -> DataFrame:
    """Per status-200 response: is the body a JSON object, and the sizes of its parts."""
    d = parse_snapshot_documents(successful_responses(responses))
    obj = F.col("is_object")

    def size_of(c: str) -> Column:
        return F.when(obj & F.col(c).isNotNull(), F.size(c))

    return d.select(
        "snapshot_id",
        obj.alias("parsed"),
        size_of("stations").alias("n_stations"),
        size_of("items").alias("n_items"),
        size_of("readings").alias("n_readings"),
        F.when(obj, jv.as_string(F.col("item_ts"))).alias("item_ts"),
    )


def valid_snapshots(responses: DataFrame) -> DataFrame:
    """Per status-200 response: whether the whole snapshot is usable."""
    return shape_snapshots(successful_responses(responses)).select("snapshot_id", "valid")


def first_item(responses: DataFrame) -> DataFrame:
    """Reading time text and reading count of the first item of each parsed snapshot."""
    d = parse_snapshot_documents(successful_responses(responses)).select(
        "snapshot_id", "is_object", "items",
        jv.as_string(F.col("item_ts")).alias("item_ts"),
        F.size("readings").alias("n_readings"),
    )
    return keep_where(d, F.col("is_object") & (F.size("items") > 0)).select(
        "snapshot_id", "item_ts", "n_readings"
    )


def extract_stations(responses: DataFrame) -> DataFrame:
    """One row per listed station of every parsed status-200 snapshot, duplicates kept."""
    d = parse_snapshot_documents(successful_responses(responses))
    rows = F.transform(
        "stations",
        lambda s, i: F.struct(
            i.alias("pos"),
            jv.as_text(jv.field(s, "$.id")).alias("station_id"),
            jv.as_string(jv.field(s, "$.name")).alias("name"),
            jv.as_double(jv.field(s, "$.location.latitude")).alias("latitude"),
            jv.as_double(jv.field(s, "$.location.longitude")).alias("longitude"),
        ),
    )
    return d.select("snapshot_id", F.inline(rows)).select(
        "snapshot_id", "pos", "station_id", "name", "latitude", "longitude"
    )


def explode_readings(responses: DataFrame) -> DataFrame:
    """One row per reading of the first item, in array order, value renamed temperature."""
    d = parse_snapshot_documents(successful_responses(responses))
    rows = F.transform(
        "readings",
        lambda r, i: F.struct(
            i.alias("pos"),
            jv.as_text(jv.field(r, "$.station_id")).alias("station_id"),
            jv.as_double(jv.field(r, "$.value")).alias("temperature"),
        ),
    )
    return d.select(
        "snapshot_id", jv.as_string(F.col("item_ts")).alias("item_ts"), F.inline(rows)
    ).select("snapshot_id", "pos", "station_id", "temperature", "item_ts")


def _station_at(pos: Column) -> Column:
    """Station struct at a 1-based position; NULL for 0."""
    return F.get(F.col("st"), pos - 1)


def _reading_rows(shaped: DataFrame, keep: Column, extra: dict[str, Column] | None = None) -> DataFrame:
    """Explode kept snapshots into one row per reading with its match and carry positions."""
    def row(r: Column, i: Column) -> Column:
        cols = [
            i.alias("pos"),
            r["station_id"].alias("station_id"),
            r["temperature"].alias("temperature"),
            r["m"].alias("m"),
            F.get(F.col("carry"), i).alias("c"),
            r["id_v"].alias("id_v"),
            r["value_v"].alias("value_v"),
        ]
        return F.struct(*cols)

    rows = F.transform("rd", row)
    base = ["snapshot_id"] + [c for c in (extra or {})]
    sel = [F.col("snapshot_id")] + [v.alias(k) for k, v in (extra or {}).items()]
    exploded = shaped.select(*sel, F.col("st"), F.col("item_ts"), F.inline(F.when(keep, rows)))
    return exploded.select(*base, "st", "item_ts", "pos", "station_id", "temperature", "m", "c",
                           "id_v", "value_v")


def lookup_station(responses: DataFrame) -> DataFrame:
    """Each reading with the first equal-id station of its snapshot; NULL metadata on a miss."""
    shaped = shape_snapshots(successful_responses(responses))
    rows = _reading_rows(shaped, F.col("lookup_ok"))
    match = _station_at(F.col("m"))
    return rows.select(
        "snapshot_id", "pos", "station_id", "temperature",
        (F.col("m") > 0).alias("matched"),
        match["name"].alias("name"), match["latitude"].alias("latitude"),
        match["longitude"].alias("longitude"),
    )


def carry_forward_station(responses: DataFrame) -> DataFrame:
    """Unmatched readings borrow the previous matched reading's station metadata.

    Snapshots whose first reading is unmatched give no rows; nothing carries
    across snapshots.
    """
    shaped = shape_snapshots(successful_responses(responses))
    rows = _reading_rows(shaped, F.col("valid"))
    src = _station_at(F.col("c"))
    return rows.select(
        "snapshot_id", "pos", "station_id", "temperature",
        (F.col("m") == 0).alias("borrowed"),
        src["name"].alias("name"), src["latitude"].alias("latitude"),
        src["longitude"].alias("longitude"),
    )


def assemble_records(responses: DataFrame) -> DataFrame:
    """The flat six-field record per looked-up reading, stamped with the first item's time."""
    shaped = shape_snapshots(successful_responses(responses))
    rows = _reading_rows(shaped, F.col("lookup_ok"))
    match = _station_at(F.col("m"))
    return rows.select(
        "snapshot_id", "pos", "station_id", "temperature",
        match["name"].alias("name"), match["latitude"].alias("latitude"),
        match["longitude"].alias("longitude"),
        et.variant_to_instant(F.col("item_ts")).alias("timestamp"),
    )


def record_json(cols: list[Column]) -> Column:
    """UTF-8 JSON text of one record; nulls kept, instants as ISO 8601 with ``Z``."""
    return F.to_json(F.struct(*cols), MESSAGE_JSON_OPTIONS)


def encode_messages(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each record as one UTF-8 JSON message value; parsing it back gives the record."""
    keys = keys if keys is not None else ["snapshot_id", "pos"]
    value = record_json([F.col(c) for c in schemas.RECORD_FIELDS]).cast("binary")
    return records.select(*keys, value.alias("value"))


def snapshots_to_topic(responses: DataFrame, topic: str = schemas.AIR_TEMPERATURE_TOPIC) -> DataFrame:
    """One message per reading of every usable snapshot, with carry-over on a miss.

    Values copy the snapshot's JSON values unchanged (the reading's value as
    the temperature and the item's timestamp text), as the original producer
    sends them.
    """
    shaped = shape_snapshots(successful_responses(responses))
    rows = _reading_rows(shaped, F.col("valid"))
    src = _station_at(F.col("c"))
    value = F.to_json(
        F.struct(
            F.col("id_v").alias("station_id"),
            F.col("value_v").alias("temperature"),
            src["name_v"].alias("name"),
            src["lat_v"].alias("latitude"),
            src["lon_v"].alias("longitude"),
            F.col("item_ts").alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
    return rows.select("snapshot_id", "pos", F.lit(topic).alias("topic"), value.alias("value"))


def snapshot_records(responses: DataFrame) -> DataFrame:
    """Typed rows the readings table gets from usable snapshots, without a topic between.

    Fields are typed as a consumer types the corresponding messages: ids and
    names as text, numbers as doubles (a non-numeric value gives NULL), and
    the item's timestamp as an instant.
    """
    shaped = shape_snapshots(successful_responses(responses))
    rows = _reading_rows(shaped, F.col("valid"))
    src = _station_at(F.col("c"))
    return rows.select(
        "snapshot_id", "pos",
        F.col("station_id"),
        jv.as_text(src["name_v"]).alias("name"),
        src["latitude"].alias("latitude"),
        src["longitude"].alias("longitude"),
        F.col("temperature"),
        et.variant_to_instant(F.col("item_ts")).alias("timestamp"),
    )


def snapshots_to_records(responses: DataFrame) -> DataFrame:
    """Stored rows straight from poll responses: typed records keyed with fresh UUIDs."""
    recs = snapshot_records(responses)
    return recs.select(random_uuid().alias("id"), *schemas.PARSED_COLUMNS)


def snapshot_rejections(responses: DataFrame) -> DataFrame:
    """Every poll that yields no readings, with the first reason it was rejected."""
    shaped = shape_snapshots(responses)
    flags = [
        ("request_failed", F.col("request_failed")), ("status", F.col("status_bad")),
        ("not_json", F.col("not_json")), ("no_stations", F.col("no_stations")),
        ("no_items", F.col("no_items")), ("no_readings", F.col("no_readings")),
        ("no_timestamp", F.col("no_timestamp")), ("bad_reading", F.col("bad_reading")),
        ("bad_station", F.col("bad_station")), ("first_unmatched", F.col("first_unmatched")),
    ]
    reason = F.lit(None).cast("string")
    for name, cond in reversed(flags):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    d = shaped.select("snapshot_id", "endpoint_id", "polled_at", reason.alias("reason"))
    return keep_where(d, F.col("reason").isNotNull())


def duplicate_station_entries(responses: DataFrame) -> DataFrame:
    """Station entries that repeat an earlier entry's id in the same snapshot."""
    d = parse_snapshot_documents(successful_responses(responses)).withColumn(
        "st", station_list(F.col("stations"))
    )
    ids = F.transform("st", lambda s: s["id"])

    def entry(s: Column, i: Column) -> Column:
        first = F.array_position(ids, s["id"]).cast("int") - 1
        head = F.get(F.col("st"), first)
        same = (
            head["name"].eqNullSafe(s["name"]) & head["latitude"].eqNullSafe(s["latitude"])
            & head["longitude"].eqNullSafe(s["longitude"])
        )
        return F.struct(i.alias("pos"), s["id"].alias("station_id"), first.alias("first_pos"),
                        s["name"].alias("ignored_name"), same.alias("same_values"))

    rows = F.filter(F.transform("st", entry),
                    lambda e: e["station_id"].isNotNull() & (e["first_pos"] < e["pos"]))
    return d.select("snapshot_id", F.inline(rows)).select(
        "snapshot_id", "pos", "station_id", "first_pos", "ignored_name", "same_values"
    )


def unknown_station_readings(responses: DataFrame) -> DataFrame:
    """Readings with no exactly equal station id in their snapshot, and whether one matches loosely."""
    d = parse_snapshot_documents(successful_responses(responses)).withColumn(
        "st", station_list(F.col("stations"))
    )

    def reading(r: Column, i: Column) -> Column:
        sid = jv.as_text(jv.field(r, "$.station_id"))
        exact = F.exists("st", lambda s: s["id"].eqNullSafe(sid))
        near = F.coalesce(F.exists("st", lambda s: station_key(s["id"]) == station_key(sid)), F.lit(False))
        return F.struct(i.alias("pos"), sid.alias("station_id"), exact.alias("exact"),
                        near.alias("near_match"))

    rows = F.filter(F.transform("readings", reading), lambda e: ~F.coalesce(e["exact"], F.lit(False)))
    return d.select("snapshot_id", F.inline(rows)).select("snapshot_id", "pos", "station_id", "near_match")


def reading_station_sets(responses: DataFrame) -> DataFrame:
    """Usable snapshots with the distinct non-null station ids of their readings."""
    shaped = shape_snapshots(successful_responses(responses))
    stations = F.array_distinct(
        F.filter(F.transform("rd", lambda r: r["station_id"]), lambda x: x.isNotNull())
    )
    d = shaped.select("snapshot_id", "endpoint_id", "polled_at", "body", stations.alias("stations"), "valid")
    return keep_where(d, F.col("valid")).drop("valid")
