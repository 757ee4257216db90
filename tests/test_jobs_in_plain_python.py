"""Jobs over the landed tables, each worked out again in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from sensorfeed import jobs
from sensorfeed.operators import messages as msg
from sensorfeed.sources.topic import read_topic
from tests.conftest import scale_dir

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


@pytest.fixture(scope="module")
def sent(spark, folder):
    """Distinct air-temperature messages, typed, with the broker's time as ``sent``."""
    topic = read_topic(spark.read.parquet(f"{folder}/topic_messages.parquet"))
    return msg.parse_messages(topic.withColumnRenamed("timestamp", "sent"), keep=["partition", "offset", "sent", "value"]).collect()


@pytest.fixture(scope="module")
def polls(spark, folder):
    """Status-200 responses with their parsed body (None if it is not a JSON object), by endpoint and time."""
    rows = spark.read.parquet(f"{folder}/poll_responses.parquet").where("status = 200").collect()
    out = []
    for r in sorted(rows, key=lambda r: (r["endpoint_id"], r["polled_at"], r["snapshot_id"])):
        try:
            body = json.loads(r["body"] or "")
        except ValueError:
            body = None
        out.append((r, body if isinstance(body, dict) else None))
    return out


def station(r):
    return r["station_id"].strip().upper()


def read(r):
    return r["station_id"] is not None and r["timestamp"] is not None


def as_text(x):
    return x if x is None or isinstance(x, str) else json.dumps(x)


def as_double(x):
    named = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "+INF": math.inf, "-Infinity": -math.inf, "-INF": -math.inf}
    return named.get(x) if isinstance(x, str) else float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def entries(body):
    found = ((body or {}).get("metadata") or {}).get("stations")
    out = []
    for s in found if isinstance(found, list) else []:
        place = s.get("location") or {}
        out.append((as_text(s.get("id")), s.get("name"), as_double(place.get("latitude")), as_double(place.get("longitude"))))
    return out


def item(body):
    items = (body or {}).get("items")
    return items[0] if isinstance(items, list) and items else None


def same(got, expected):
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_resends_are_dropped(spark, folder, sent):
    best = {}
    for r in filter(read, sent):
        key = r["station_id"], r["timestamp"]
        best[key] = min(best.get(key, (r["sent"], r["partition"], r["offset"])), (r["sent"], r["partition"], r["offset"]))
    same(jobs.drop_resent_messages(spark, folder).select("station_id", "timestamp", "partition", "offset"),
         [(*key, *order[1:]) for key, order in best.items()])


def test_busiest_stations(spark, folder, sent):
    counts = Counter(station(r) for r in sent if r["station_id"] is not None)
    ranks = {n: i + 1 for i, n in enumerate(sorted(set(counts.values()), reverse=True))}
    same(jobs.busiest_stations(spark, folder), [(s, ranks[n], n, n / sum(counts.values())) for s, n in counts.items() if ranks[n] <= 20])


def test_delays(spark, folder, sent):
    timed = [(r, (r["sent"] - r["timestamp"]).total_seconds()) for r in sent if r["timestamp"] is not None]
    same(jobs.late_message_report(spark, folder).select("partition", "offset", "station_id", "delay_seconds"),
         [(r["partition"], r["offset"], r["station_id"], d) for r, d in timed if d > 3600])
    days = defaultdict(list)
    for r, d in timed:
        days[r["sent"].date()].append(d)
    got = {r["day"]: r for r in jobs.ingest_delay_quantiles(spark, folder).collect()}
    assert {d: r["n"] for d, r in got.items()} == {d: len(v) for d, v in days.items()}
    for day, values in days.items():
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            low, high = (sum(f(v) for v in values) for f in (lambda v: v < got[day][name], lambda v: v <= got[day][name]))
            assert low - 1 - 0.01 * len(values) <= q * len(values) <= high + 1 + 0.01 * len(values)


def test_messages_of_a_day(spark, folder, sent):
    start = dt.datetime(2026, 5, 10)
    same(jobs.read_topic_time_range(spark, folder).select("partition", "offset", "station_id", "timestamp"),
         [(r["partition"], r["offset"], r["station_id"], r["timestamp"]) for r in sent if start <= r["sent"] < start + DAY])


def test_payload_keys(spark, folder, sent):
    known, counts = {"station_id", "name", "latitude", "longitude", "temperature", "timestamp"}, Counter()
    for r in sent:
        try:
            body = json.loads(bytes(r["value"] or b"").decode(errors="replace"))
        except ValueError:
            continue
        counts.update((r["sent"].date(), key, key in known) for key in (body if isinstance(body, dict) else ()))
    same(jobs.payload_key_drift(spark, folder), [(*key, n) for key, n in counts.items()])


def test_stations_on_the_topic_by_day(spark, folder, sent):
    days = defaultdict(list)
    for r in filter(read, sent):
        days[r["timestamp"].date()].append(station(r))
    got = {r["day"]: r for r in jobs.approx_distinct_stations_daily(spark, folder).collect()}
    assert {d: r["messages"] for d, r in got.items()} == {d: len(v) for d, v in days.items()}
    assert all(abs(got[d]["stations_est"] - len(set(v))) <= 0.05 * len(set(v)) for d, v in days.items())


def test_topic_and_table_are_reconciled(spark, folder, sent):
    stored = spark.read.parquet(f"{folder}/stored_readings.parquet").collect()
    sides = [defaultdict(list), defaultdict(list)]
    for side, rows in zip(sides, (sent, stored), strict=True):
        for r in filter(read, rows):
            side[station(r), r["timestamp"].date()].append(r["timestamp"])
    expected = []
    for key in sides[0].keys() | sides[1].keys():
        a, b = sides[0][key], sides[1][key]
        x, y = len(set(a)), len(set(b))
        status = "missing" if x > y else "extra" if y > x else "match" if len(a) == len(b) else "copies"
        expected.append((*key, len(a), len(b), x, y, status))
    same(jobs.reconcile_topic_with_table(spark, folder), expected)


def test_latest_of_table_and_topic(spark, folder, sent):
    stored = spark.read.parquet(f"{folder}/stored_readings.parquet").collect()
    best = {}
    for source, rows in (("stored", stored), ("message", sent)):
        for r in filter(read, rows):
            best[station(r)] = max(best.get(station(r), (dt.datetime.min, "")), (r["timestamp"], source == "message" and "~" or "stored"))
    same(jobs.merge_current_conditions(spark, folder).select("station", "timestamp", "source"),
         [(s, t, "message" if source == "~" else source) for s, (t, source) in best.items()])


def test_bodies_are_taken_apart(spark, folder, polls):
    stations, readings, items, parsed = [], [], [], []
    for r, body in polls:
        i, snapshot = item(body), r["snapshot_id"]
        listed = ((body or {}).get("metadata") or {}).get("stations")
        found = (i or {}).get("readings")
        n = len(found) if isinstance(found, list) else None
        parsed.append((snapshot, body is not None, len(listed) if isinstance(listed, list) else None,
                       len(body["items"]) if body and isinstance(body.get("items"), list) else None, n, as_text((i or {}).get("timestamp"))))
        stations += [(snapshot, pos, *entry) for pos, entry in enumerate(entries(body))]
        if i is not None:
            items.append((snapshot, as_text(i.get("timestamp")), n))
            readings += [(snapshot, pos, as_text(x.get("station_id")), as_double(x.get("value")), as_text(i.get("timestamp")))
                         for pos, x in enumerate(found or [])]
    same(jobs.parse_snapshots(spark, folder), parsed)
    same(jobs.extract_stations(spark, folder), stations)
    same(jobs.first_item(spark, folder), items)
    same(jobs.explode_readings(spark, folder), readings)


def test_station_entries_and_readings_that_do_not_fit(spark, folder, polls):
    doubles, unknown = [], []
    for r, body in polls:
        first = {}
        for pos, entry in enumerate(entries(body)):
            if entry[0] is not None and (at := first.setdefault(entry[0], (pos, entry)))[0] != pos:
                doubles.append((r["snapshot_id"], pos, entry[0], at[0], entry[1], at[1] == entry))
        ids = {e[0] for e in entries(body)}
        near = {x.strip().upper() for x in ids if x is not None}
        for pos, x in enumerate((item(body) or {}).get("readings") or []):
            if (name := as_text(x.get("station_id"))) not in ids:
                unknown.append((r["snapshot_id"], pos, name, name is not None and name.strip().upper() in near))
    same(jobs.duplicate_station_entries(spark, folder), doubles)
    same(jobs.unknown_station_readings(spark, folder), unknown)


def test_poll_sequences(spark, folder, polls):
    valid = {r["snapshot_id"] for r in jobs.valid_snapshots(spark, folder).where("valid").collect()}
    changed, churn, resent, last, usable = [], [], set(), {}, {}
    for r, body in polls:
        endpoint = r["endpoint_id"]
        if endpoint in last and last[endpoint] == r["body"]:
            resent.add(r["snapshot_id"])
        else:
            changed.append((r["snapshot_id"], endpoint, r["polled_at"], r["body"]))
        last[endpoint] = r["body"]
        if r["snapshot_id"] in valid:
            now = {as_text(x["station_id"]) for x in item(body)["readings"]} - {None}
            if endpoint in usable:
                before, text = usable[endpoint]
                churn.append((r["snapshot_id"], endpoint, r["polled_at"], len(now - before), len(before - now), text == r["body"]))
            usable[endpoint] = now, r["body"]
    same(jobs.changed_snapshots_only(spark, folder), changed)
    same(jobs.snapshot_station_churn(spark, folder), churn)

    health = defaultdict(Counter)
    for r in spark.read.parquet(f"{folder}/poll_responses.parquet").collect():
        kind = "failed" if r["status"] is None else "ok" if r["status"] == 200 else "http_error"
        hour = r["polled_at"].replace(minute=0, second=0, microsecond=0)
        health[r["endpoint_id"], hour].update(["polls", kind] + ["usable"] * (r["snapshot_id"] in valid) + ["resent"] * (r["snapshot_id"] in resent))
    columns = ["polls", "ok", "failed", "http_error", "usable", "resent"]
    same(jobs.endpoint_poll_health(spark, folder).select("endpoint_id", "hour", *columns),
         [(*key, *(n[c] for c in columns)) for key, n in health.items()])


def test_station_versions(spark, folder, polls):
    times = {(r["snapshot_id"]): r["timestamp"] for r in jobs.assemble_records(spark, folder).collect()}
    seen = defaultdict(list)
    for r, body in polls:
        text = as_text((item(body) or {}).get("timestamp"))
        if text is None or (when := times.get(r["snapshot_id"]) or instant(text)) is None:
            continue
        for entry in {e[0]: e for e in reversed(entries(body)) if e[0] is not None}.values():
            seen[entry[0]].append((when, r["snapshot_id"], entry[1:]))
    expected = []
    for name, found in seen.items():
        runs = []
        for when, _, values in sorted(found, key=lambda x: x[:2]):
            if not runs or runs[-1][1] != values:
                runs.append((when, values))
        ends = [when for when, _ in runs[1:]] + [None]
        expected += [(name, when, end, *values, end is None) for (when, values), end in zip(runs, ends, strict=True)]
    history = jobs.station_history(spark, folder)
    same(history, expected)
    versions = sorted(expected, key=lambda v: (v[0], v[1]))
    pairs = [(a, b) for a, b in zip(versions, versions[1:], strict=False) if a[0] == b[0] and a[2] == b[1]]
    same(jobs.station_renames(spark, folder), [(b[0], b[1], a[3], b[3]) for a, b in pairs if a[3] != b[3]])
    same(jobs.station_moves(spark, folder).drop("moved_km"),
         [(b[0], b[1], *a[4:6], *b[4:6]) for a, b in pairs if a[4:6] != b[4:6] and None not in (*a[4:6], *b[4:6])])


def instant(text):
    try:
        when = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return when.astimezone(dt.timezone.utc).replace(tzinfo=None) if when.tzinfo else when


def test_neighbours(spark, folder):
    def apart(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        return 12742 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    places = {r["station_id"]: (r["latitude"], r["longitude"]) for r in jobs.station_history(spark, folder).collect()
              if r["is_current"] and None not in (r["latitude"], r["longitude"])}
    expected, group = [], {s: s for s in places}
    for a in places:
        ranked = sorted((apart(places[a], places[b]), b) for b in places if b != a)
        expected += [(a, i + 1, b) for i, (_, b) in enumerate(ranked[:3])]
        for d, b in ranked:
            if d <= 5 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {s: low if g == high else g for s, g in group.items()}
    same(jobs.nearest_stations(spark, folder).select("station_id", "rank", "neighbour_id"), expected)
    sizes = Counter(group.values())
    same(jobs.station_proximity_groups(spark, folder), [(s, g, sizes[g]) for s, g in group.items()])


@pytest.mark.parametrize("text", ["2026-13-40T99:00:00", "2026-02-30T10:00:00Z"])
def test_dates_that_do_not_exist_are_invalid(spark, text):
    value = bytearray(json.dumps({"station_id": "A", "temperature": 1.5, "timestamp": text}).encode())
    made = spark.createDataFrame([(0, 0, value)], "partition int, offset long, value binary")
    assert msg.quarantine_bad_messages(made).first()["reason"] == "bad_time"


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_last_day(spark, sf):
    cutoff = dt.datetime(2026, 5, 25)
    hourly = {(r["station"], r["hour"]): r["mean_t"] for r in jobs.hourly_station_stats(spark, scale_dir(sf)).collect()}
    naive = {}
    for (name, hour), t in sorted(hourly.items()):
        if hour < cutoff:
            naive[name, hour.hour] = t
    errors = [(abs(r["forecast"] - t), abs(naive[r["station"], r["hour"].hour] - t))
              for r in jobs.forecast_next_hours(spark, scale_dir(sf)).collect()
              if (r["station"], r["hour"].hour) in naive for t in [hourly[r["station"], r["hour"]]]]
    assert len(errors) > 400 and sum(a for a, _ in errors) < 0.9 * sum(b for _, b in errors)


def test_published_readings_parse_back(spark, folder):
    topic = jobs.publish_topic(spark, folder).withColumn("partition", msg.F.lit(0)).withColumn("offset", msg.F.lit(0))
    columns = ["station_id", "name", "latitude", "longitude", "temperature", "timestamp"]
    same(msg.parse_messages(topic, keep=[]).select(columns), map(tuple, spark.read.parquet(f"{folder}/stored_readings.parquet").select(columns).collect()))


def test_appended_table_holds_old_and_new_rows(spark, folder, sent):
    stored = spark.read.parquet(f"{folder}/stored_readings.parquet")
    table = jobs.append_readings(spark, folder)
    ids = {r["id"] for r in stored.select("id").collect()}
    same(table.where(table["id"].isin(list(ids))), map(tuple, stored.select(table.columns).collect()))
    assert table.count() == len(ids) + len(sent) == table.select("id").distinct().count()
