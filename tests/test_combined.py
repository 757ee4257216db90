"""Tables made from several sources, worked out again in plain Python from their typed inputs."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorfeed import jobs, schemas
from sensorfeed.operators import combined
from sensorfeed.operators import messages as msg
from sensorfeed.sources.topic import read_topic
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def station(r):
    return r["station_id"].strip().upper()


def usable(r, value="temperature"):
    return r["station_id"] is not None and r["timestamp"] is not None and r[value] is not None and r[value] == r[value]


def same(got, expected):
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


@pytest.fixture(scope="module")
def snapshot_readings(spark, folder):
    polls = {r["snapshot_id"]: r for r in table(spark, folder, "poll_responses").drop("body").collect()}
    return [(polls[r["snapshot_id"]], r) for r in jobs.assemble_records(spark, folder).collect() if usable(r)]


def test_backfill_adds_what_the_table_lacks_once(spark, folder, snapshot_readings):
    def cut(t):
        return t.replace(microsecond=t.microsecond // 1000 * 1000)

    stored = {(station(r), cut(r["timestamp"])) for r in table(spark, folder, "stored_readings").collect()
              if r["station_id"] is not None and r["timestamp"] is not None}
    best = {}
    for poll, r in snapshot_readings:
        key, order = (station(r), cut(r["timestamp"])), (poll["polled_at"], r["snapshot_id"], r["pos"])
        if key not in stored and (key not in best or order < best[key][0]):
            best[key] = order, (r["station_id"], r["name"], r["latitude"], r["longitude"], r["temperature"], key[1])
    added = jobs.backfill_from_snapshots(spark, folder)
    same(added.drop("id").collect(), [row for _, row in best.values()])
    assert best and added.select("id").distinct().count() == len(best)


def test_mirrors_only_fill_in(spark, folder, snapshot_readings):
    mirrors = {r["endpoint_id"] for r in table(spark, folder, "feed_endpoints").collect() if r["feed"] == "air-temperature-mirror"}
    rows = defaultdict(list)
    for poll, r in snapshot_readings:
        mirror = poll["endpoint_id"] in mirrors
        rows[station(r), r["timestamp"]].append(((not mirror, poll["polled_at"], r["snapshot_id"], r["pos"]), poll["endpoint_id"], r))
    expected = []
    for key, found in rows.items():
        (primary, *_), endpoint, r = max(found, key=lambda x: x[0])
        expected.append((*key, endpoint, r["temperature"], r["name"], r["latitude"], r["longitude"], not primary,
                         len({x["temperature"] for *_, x in found}) > 1))
    same(jobs.merge_mirrored_feeds(spark, folder).collect(), expected)


def first_messages(parsed):
    best = {}
    for r in parsed:
        key, order = (station(r), r["timestamp"]), (r["sent"], r["partition"], r["offset"])
        if key not in best or order < best[key][0]:
            best[key] = order, r
    return {key: r for key, (_, r) in best.items()}


def test_clean_readings_take_their_station_from_the_history(spark, folder):
    topic = read_topic(table(spark, folder, "topic_messages")).withColumnRenamed("timestamp", "sent")
    classified = msg.classify_messages(topic, keep=["partition", "offset", "sent"]).where("reason is null").collect()
    history = defaultdict(list)
    for v in jobs.station_history(spark, folder).collect():
        history[station(v)].append(v)
    expected = []
    for (name, when), r in first_messages(classified).items():
        valid = [v for v in history[name] if v["valid_from"] <= when and (v["valid_to"] is None or when < v["valid_to"])]
        source = min(valid, key=lambda v: (-v["valid_from"].timestamp(), v["station_id"])) if valid else r
        expected.append((name, when, r["partition"], r["offset"], r["temperature"], source["name"], source["latitude"],
                         source["longitude"], bool(valid)))
    same(jobs.clean_readings_table(spark, folder).collect(), expected)


def test_hourly_weather_counts_each_reading_once(spark, folder):
    keep = ["partition", "offset", "sent"]
    topics = table(spark, folder, "topic_messages").withColumnRenamed("timestamp", "sent")
    air = msg.parse_messages(topics.where(F.col("topic") == schemas.AIR_TEMPERATURE_TOPIC), keep=keep).collect()
    rain = msg.parse_rainfall(topics.where(F.col("topic") == schemas.RAINFALL_TOPIC), keep=keep).collect()
    hours = defaultdict(lambda: ([], []))
    for side, (rows, value) in enumerate(((air, "temperature"), (rain, "rainfall_mm"))):
        for (name, when), r in first_messages(r for r in rows if usable(r, value)).items():
            hours[name, when.replace(minute=0, second=0, microsecond=0)][side].append(r[value])
    got = {(r["station"], r["hour"]): r for r in jobs.hourly_weather_from_topics(spark, folder).collect()}
    assert got.keys() == hours.keys()
    for key, (t, mm) in hours.items():
        r = got[key]
        assert (r["t_readings"], r["rain_readings"]) == (len(t), len(mm))
        assert r["mean_t"] == (pytest.approx(sum(t) / len(t)) if t else None)
        assert r["rain_mm"] == (pytest.approx(sum(mm)) if mm else None)


def test_clean_readings_compute_their_messages_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    made = spark.range(40).selectExpr(
        "0 partition", "id offset", "timestamp_seconds(id) broker_ts", "string(null) reason", "concat('S', id % 4) station_id",
        "'made up' name", "1.3D latitude", "103.8D longitude", "timestamp_seconds(id * 60) timestamp", "25D temperature")
    history = spark.createDataFrame([], "station_id string, valid_from timestamp, valid_to timestamp, name string, latitude double, longitude double")
    assert len(combined.clean_readings(made.mapInArrow(count, made.schema), history).collect()) == 40
    assert seen.value == 40
