"""Streams over a topic that is landed in many files, newest first, with copies that arrive late."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sensorfeed import jobs, schemas
from sensorfeed.operators import messages as msg
from sensorfeed.sources.tables import LandedTables
from sensorfeed.sources.topic import read_topic
from tests.conftest import scale_dir

PARTS = 5


@pytest.fixture(scope="module")
def topic(spark):
    return spark.read.parquet(scale_dir("sf0.001") + "/topic_messages.parquet").cache()


@pytest.fixture(scope="module")
def folder(spark, topic, tmp_path_factory):
    """The topic in five files by broker time, newest first; each later file also repeats some messages of earlier ones."""
    folder = str(tmp_path_factory.mktemp("parts"))
    edges = topic.select(F.percentile(F.unix_micros("timestamp"), [i / PARTS for i in range(1, PARTS)])).first()[0]
    part = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e < F.unix_micros("timestamp")))
    for i in range(PARTS - 1, -1, -1):
        rows = topic.where(part == i).unionByName(topic.where((part > i) & (F.col("offset") % 7 == i)))
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
        for name in os.listdir(f"{folder}/topic_messages.parquet"):
            path = f"{folder}/topic_messages.parquet/{name}"
            if name.startswith("part-") and os.path.getmtime(path) > 1e9 + 100:
                os.utime(path, (1e9 + PARTS - i, 1e9 + PARTS - i))
    return folder


@pytest.fixture(autouse=True)
def one_file_at_a_time(monkeypatch):
    stream = LandedTables.topic_stream
    monkeypatch.setattr(LandedTables, "topic_stream", lambda self: stream(self, 1))


def rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_each_message_is_stored_once(spark, topic, folder):
    parsed = msg.parse_messages(read_topic(topic), keep=[])
    assert rows(jobs.topic_to_table(spark, folder), schemas.PARSED_COLUMNS) == rows(parsed, schemas.PARSED_COLUMNS)


def test_replay_safe_table_has_each_position_once(spark, topic, folder):
    got = jobs.replay_safe_append(spark, folder)
    assert rows(got, ["topic", "partition", "offset"]) == rows(read_topic(topic), ["topic", "partition", "offset"])
    assert got.select("id").distinct().count() == got.count()


def test_rainfall_is_stored_once(spark, topic, folder):
    columns = ["partition", "offset", "station_id", "rainfall_mm", "timestamp"]
    expected = msg.parse_rainfall(read_topic(topic, schemas.RAINFALL_TOPIC))
    assert rows(jobs.rainfall_topic_to_table(spark, folder), columns) == rows(expected, columns)


def test_hourly_stats_count_late_messages(spark, topic, folder):
    parsed = [r for r in msg.parse_messages(read_topic(topic), keep=[]).collect()
              if r["station_id"] is not None and r["timestamp"] is not None and r["temperature"] is not None
              and r["temperature"] == r["temperature"]]
    expected = {}
    for r in parsed:
        key = r["station_id"].strip().upper(), r["timestamp"].replace(minute=0, second=0, microsecond=0)
        expected.setdefault(key, []).append(r["temperature"])
    got = {(r["station"], r["hour"]): r for r in jobs.stream_station_hourly_stats(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        r = got[key]
        assert (r["n"], r["min_t"], r["max_t"]) == (len(values), min(values), max(values))
        assert r["mean_t"] == pytest.approx(sum(values) / len(values))


def test_first_message_of_a_reading_wins_in_any_order(spark, folder):
    columns = ["station_id", "timestamp", "partition", "offset", "temperature", "name", "latitude", "longitude"]
    assert rows(jobs.stream_dedupe_readings(spark, folder), columns) == rows(jobs.drop_resent_messages(spark, folder), columns)


def test_current_conditions_keep_the_latest_reading(spark, topic, folder):
    best = {}
    for r in msg.parse_messages(read_topic(topic).withColumn("sent", F.col("timestamp")), keep=["partition", "offset", "sent"]).collect():
        if r["station_id"] is not None and r["timestamp"] is not None:
            station, order = r["station_id"].strip().upper(), (r["timestamp"], r["sent"], r["partition"], r["offset"])
            if station not in best or order > best[station][0]:
                best[station] = order, str(r["temperature"])
    got = jobs.stream_current_conditions(spark, folder).collect()
    assert {r["station"]: (r["timestamp"], str(r["temperature"])) for r in got} == {k: (v[0][0], v[1]) for k, v in best.items()}
