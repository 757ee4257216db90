"""Snapshot shaping: hand-made documents for each rule, and a brute-force check on landed data."""

from __future__ import annotations

import json

import pytest

from sensorfeed.operators import snapshots as snap
from tests.conftest import scale_dir

# A made-up two-station snapshot; every case below edits a copy of it.
BASE = {
    "metadata": {"stations": [
        {"id": "A", "name": "Alpha", "location": {"latitude": 1.25, "longitude": 103.75}},
        {"id": "B", "name": "Beta", "location": {"latitude": 1.5, "longitude": 103.875}},
    ]},
    "items": [{"timestamp": "2025-01-04T18:00:00+08:00",
               "readings": [{"station_id": "A", "value": 28.5}, {"station_id": "B", "value": 27}]}],
}


def doc(edit=None):
    d = json.loads(json.dumps(BASE))
    if edit:
        edit(d)
    return json.dumps(d)


def responses(spark, bodies, status=200):
    rows = [(i, 1, "u", None, status, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "snapshot_id long, endpoint_id long, url string, polled_at timestamp, status int, body string, error string"
    )


def carry_rows(spark, body, status=200):
    return snap.carry_forward_station(responses(spark, [body], status)).orderBy("pos").collect()


def test_base_snapshot_gives_two_matched_rows(spark):
    rows = snap.assemble_records(responses(spark, [doc()])).orderBy("pos").collect()
    assert [(r.station_id, r.name, r.latitude, r.longitude, r.temperature) for r in rows] == [
        ("A", "Alpha", 1.25, 103.75, 28.5), ("B", "Beta", 1.5, 103.875, 27.0)]
    assert {str(r.timestamp) for r in rows} == {"2025-01-04 10:00:00"}


@pytest.mark.parametrize("status", [204, 500, None])
def test_non_200_gives_no_rows(spark, status):
    assert carry_rows(spark, doc(), status) == []


@pytest.mark.parametrize("body", ["<html>oops</html>", "", '{"metadata": {"stations": [', "[]", "null"])
def test_bodies_that_are_not_objects_give_no_rows(spark, body):
    assert carry_rows(spark, body) == []


def test_missing_metadata_or_empty_items_or_readings(spark):
    assert carry_rows(spark, doc(lambda d: d.pop("metadata"))) == []
    assert carry_rows(spark, doc(lambda d: d.update(items=[]))) == []
    assert carry_rows(spark, doc(lambda d: d["items"][0].update(readings=[]))) == []


def test_second_item_is_ignored(spark):
    def extra(d):
        d["items"].append({"timestamp": "2025-01-04T19:00:00+08:00",
                           "readings": [{"station_id": "A", "value": -999}]})
    rows = carry_rows(spark, doc(extra))
    assert [r.temperature for r in rows] == [28.5, 27.0]


def test_first_duplicate_station_wins_and_readings_repeat(spark):
    def dup(d):
        d["metadata"]["stations"].append({"id": "A", "name": "Alpha-dup", "location": {"latitude": 0, "longitude": 0}})
        d["items"][0]["readings"].append({"station_id": "A", "value": 30})
    rows = carry_rows(spark, doc(dup))
    assert [r.name for r in rows] == ["Alpha", "Beta", "Alpha"]


def test_unknown_station_borrows_previous_match(spark):
    def mid(d):
        d["items"][0]["readings"].insert(1, {"station_id": "X", "value": 1.0})
    rows = carry_rows(spark, doc(mid))
    assert [(r.station_id, r.name, r.borrowed) for r in rows] == [
        ("A", "Alpha", False), ("X", "Alpha", True), ("B", "Beta", False)]
    lookup = snap.lookup_station(responses(spark, [doc(mid)])).orderBy("pos").collect()
    assert [(r.station_id, r.name, r.matched) for r in lookup][1] == ("X", None, False)


def test_unknown_first_reading_drops_snapshot(spark):
    def first(d):
        d["items"][0]["readings"].insert(0, {"station_id": "X", "value": 1.0})
    assert carry_rows(spark, doc(first)) == []
    rej = snap.snapshot_rejections(responses(spark, [doc(first)])).collect()
    assert [r.reason for r in rej] == ["first_unmatched"]


def test_null_value_passes_but_missing_value_drops(spark):
    rows = carry_rows(spark, doc(lambda d: d["items"][0]["readings"][1].update(value=None)))
    assert [r.temperature for r in rows] == [28.5, None]
    assert carry_rows(spark, doc(lambda d: d["items"][0]["readings"][1].pop("value"))) == []


def test_location_rules(spark):
    assert carry_rows(spark, doc(lambda d: d["metadata"]["stations"][1].pop("location"))) == []
    assert carry_rows(spark, doc(lambda d: d["metadata"]["stations"][1].update(location=None))) == []

    def unused(d):
        d["metadata"]["stations"].append({"id": "C", "name": "Gamma"})
    assert len(carry_rows(spark, doc(unused))) == 2


def test_null_ids_match(spark):
    def nulls(d):
        d["metadata"]["stations"][0]["id"] = None
        d["items"][0]["readings"][0]["station_id"] = None
    rows = carry_rows(spark, doc(nulls))
    assert [(r.station_id, r.name) for r in rows] == [(None, "Alpha"), ("B", "Beta")]


def test_messages_are_json_with_unchanged_values(spark):
    out = snap.snapshots_to_topic(responses(spark, [doc()])).orderBy("pos").collect()
    assert [json.loads(r.value) for r in out] == [
        {"station_id": "A", "temperature": 28.5, "name": "Alpha", "latitude": 1.25, "longitude": 103.75,
         "timestamp": "2025-01-04T18:00:00+08:00"},
        {"station_id": "B", "temperature": 27, "name": "Beta", "latitude": 1.5, "longitude": 103.875,
         "timestamp": "2025-01-04T18:00:00+08:00"}]


def _brute_force(pdf):
    """The shaping rules applied in plain Python, per response."""
    def txt(x):
        return None if x is None else (x if isinstance(x, str) else json.dumps(x))

    reasons, rows = {}, 0
    for row in pdf.itertuples():
        reason, n = None, 0
        if row.status != row.status or row.status is None:
            reason = "request_failed"
        elif row.status != 200:
            reason = "status"
        else:
            try:
                d = json.loads(row.body)
            except Exception:
                d = None
            if not isinstance(d, dict):
                reason = "not_json"
            else:
                md = d.get("metadata")
                stations = md.get("stations") if isinstance(md, dict) else None
                items = d.get("items")
                i0 = items[0] if isinstance(items, list) and items else None
                readings = i0.get("readings") if isinstance(i0, dict) else None
                if not isinstance(stations, list):
                    reason = "no_stations"
                elif not isinstance(items, list) or not items:
                    reason = "no_items"
                elif not isinstance(readings, list) or not readings:
                    reason = "no_readings"
                elif "timestamp" not in i0:
                    reason = "no_timestamp"
                elif any("station_id" not in r or "value" not in r for r in readings):
                    reason = "bad_reading"
                else:
                    matches, bad = [], False
                    for r in readings:
                        m = None
                        for i, s in enumerate(stations):
                            if "id" not in s:
                                bad = True
                                break
                            if txt(s["id"]) == txt(r["station_id"]):
                                m = i
                                break
                        if m is not None:
                            loc = stations[m].get("location")
                            if "name" not in stations[m] or not isinstance(loc, dict) \
                                    or "latitude" not in loc or "longitude" not in loc:
                                bad = True
                        matches.append(m)
                    if bad:
                        reason = "bad_station"
                    elif matches[0] is None:
                        reason = "first_unmatched"
                    else:
                        n = len(matches)
        if reason:
            reasons[row.snapshot_id] = reason
        rows += n
    return reasons, rows


def test_landed_responses_match_brute_force(spark):
    resp = spark.read.parquet(scale_dir("sf0.01") + "/poll_responses.parquet")
    reasons, rows = _brute_force(resp.toPandas())
    got = {r.snapshot_id: r.reason for r in snap.snapshot_rejections(resp).collect()}
    assert got == reasons
    assert snap.carry_forward_station(resp).count() == rows
