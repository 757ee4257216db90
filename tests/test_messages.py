"""Message typing: one row per message, permissive fields, reading-time formats, round trip."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorfeed.operators import messages as msg
from sensorfeed.operators import snapshots as snap

UTC = dt.timezone.utc


def parse_one(spark, payload):
    value = None if payload is None else bytearray(payload.encode("utf-8") if isinstance(payload, str) else payload)
    df = spark.createDataFrame([(0, 0, value)], "partition int, offset long, value binary")
    return msg.parse_messages(df).collect()[0]


def test_integer_and_numeric_id(spark):
    r = parse_one(spark, '{"station_id": 7, "temperature": 28, "timestamp": "2025-01-04T18:00:00+08:00"}')
    assert (r.station_id, r.temperature) == ("7", 28.0)
    assert r.timestamp.replace(tzinfo=None) == dt.datetime(2025, 1, 4, 10, 0)


@pytest.mark.parametrize("value", ['"28.5"', '"hot"', '"28,5"'])
def test_string_temperature_is_null(spark, value):
    r = parse_one(spark, '{"station_id": "A", "temperature": %s}' % value)
    assert r.station_id == "A" and r.temperature is None


def test_nan_stays_nan(spark):
    r = parse_one(spark, '{"station_id": "A", "temperature": NaN}')
    assert r.temperature != r.temperature


@pytest.mark.parametrize("ts,expected", [
    ('"2025-01-04T18:00:00.123456+08:00"', dt.datetime(2025, 1, 4, 10, 0, 0, 123456)),
    ('"2025-01-04T18:00:00"', dt.datetime(2025, 1, 4, 18, 0)),
    ('"2025-01-04T10:00:00Z"', dt.datetime(2025, 1, 4, 10, 0)),
    ("1735984800", dt.datetime(2025, 1, 4, 10, 0)),
    ('"junk"', None), ('"1735984800"', None),
])
def test_reading_time_formats(spark, ts, expected):
    r = parse_one(spark, '{"station_id": "A", "timestamp": %s}' % ts)
    got = None if r.timestamp is None else r.timestamp.replace(tzinfo=None)
    assert got == expected


@pytest.mark.parametrize("payload", [None, "", "ping", "[]", "null", "{}", '{"station_id": "A", "temp',
                                     b"\xff\xfe{"])
def test_bad_payloads_give_one_null_row(spark, payload):
    r = parse_one(spark, payload)
    assert all(r[c] is None for c in ("station_id", "name", "latitude", "longitude", "temperature", "timestamp"))


def test_case_sensitive_keys_and_extra_keys(spark):
    r = parse_one(spark, '{"Station_id": "A", "temperature": 1, "humidity": 50}')
    assert r.station_id is None and r.temperature == 1.0


def test_payload_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(0, 0, bytearray(b"A\xffB")), (0, 1, None), (0, 2, bytearray(b""))],
                               "partition int, offset long, value binary")
    got = {r.offset: r.value for r in msg.payload_text(df).collect()}
    assert got == {0: "A�B", 1: None, 2: ""}


def test_event_time_kinds(spark):
    payloads = ['{"timestamp": "2025-01-04T18:00:00+08:00"}', '{"timestamp": "2025-01-04T18:00:00"}',
                '{"timestamp": 1735984800}', '{"timestamp": "n/a"}', '{"x": 1}', "ping"]
    df = spark.createDataFrame([(0, i, bytearray(p.encode())) for i, p in enumerate(payloads)],
                               "partition int, offset long, value binary")
    kinds = [r.kind for r in msg.parse_event_time(df).orderBy("offset").collect()]
    assert kinds == ["offset", "local", "epoch", "invalid", "missing", "missing"]


def test_quarantine_reasons(spark):
    payloads = [None, "ping", '{"temperature": 1, "timestamp": 1}', '{"station_id": " ", "timestamp": 1}',
                '{"station_id": "A", "timestamp": "x", "temperature": 1}',
                '{"station_id": "A", "timestamp": 1, "temperature": "hot"}',
                '{"station_id": "A", "timestamp": 1, "temperature": 2.5}']
    df = spark.createDataFrame([(0, i, None if p is None else bytearray(p.encode())) for i, p in enumerate(payloads)],
                               "partition int, offset long, value binary")
    reasons = [r.reason for r in msg.quarantine_bad_messages(df).orderBy("offset").collect()]
    assert reasons == ["null_payload", "not_json", "bad_key", "bad_key", "bad_time", "bad_temperature", None]


def test_encoded_records_parse_back_to_the_record(spark):
    rows = [("A", 28.5, "Ærby", 1.25, 103.75, dt.datetime(2025, 1, 4, 10, 0, 0, 123456, tzinfo=UTC)),
            (None, None, None, None, None, None),
            ("B", float("nan"), None, -0.0001, 1e-4, dt.datetime(1999, 12, 31, 23, 59, tzinfo=UTC))]
    recs = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "pos int, station_id string, temperature double, name string, latitude double, longitude double, "
        "timestamp timestamp")
    enc = snap.encode_messages(recs, keys=["pos"]).withColumnRenamed("pos", "offset")
    back = msg.parse_messages(enc.withColumn("partition", enc["offset"] * 0), keep=["offset"]).orderBy("offset").collect()
    orig = recs.orderBy("pos").collect()
    for a, b in zip(orig, back):
        for c in ("station_id", "name", "latitude", "longitude", "timestamp"):
            assert a[c] == b[c]
        assert (a.temperature == b.temperature) or (a.temperature != a.temperature and b.temperature != b.temperature) \
            or (a.temperature is None and b.temperature is None)


def test_row_ids_are_distinct_v4(spark):
    from sensorfeed.functions.keys import UUID_V4_PATTERN

    df = spark.range(2000).selectExpr("cast(id % 3 as string) as station_id")
    ids = msg.with_row_id(df)
    assert ids.where(~ids.id.rlike(UUID_V4_PATTERN)).count() == 0
    assert ids.select("id").distinct().count() == 2000
