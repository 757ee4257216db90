"""Ordered per-station jobs against plain pandas, with small buckets so day edges are stitched."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorfeed.operators import readings as rd
from sensorfeed.operators import sequences as seq


@pytest.fixture(scope="module")
def odd_readings(spark):
    """Made-up readings: one busy station, sparse ones, repeated instants, nulls and NaN."""
    rng = random.Random(5)
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(1500):
        station = "WX0001" if i % 3 else rng.choice(["WX0002", " wx0002", "WX0003", None])
        ts = base + dt.timedelta(minutes=rng.randrange(0, 4 * 24 * 60, 7))
        temp = rng.choice([20.0, 20.0, 21.5, 23.0, 35.0, None, float("nan"), round(rng.uniform(5, 30), 1)])
        rows.append((f"id{i:05d}", station, "n", 1.0, 2.0, temp, ts))
    rows.append(("id99999", None, None, None, None, None, None))
    return spark.createDataFrame(
        rows, "id string, station_id string, name string, latitude double, longitude double, "
              "temperature double, timestamp timestamp")


def test_previous_row_across_small_buckets(spark, odd_readings):
    p = rd.station_times(odd_readings, bucket_seconds=3600)
    got = seq.with_previous(p, ["station"], ["timestamp"], ["timestamp"], bucket_seconds=3600)
    got = got.select("station", "timestamp", "prev_timestamp").toPandas()
    want = p.select("station", "timestamp").toPandas().sort_values(["station", "timestamp"])
    want["prev_timestamp"] = want.groupby("station")["timestamp"].shift(1)
    merged = got.merge(want, on=["station", "timestamp"], suffixes=("", "_want"))
    assert len(merged) == len(want) == len(got)
    assert ((merged.prev_timestamp == merged.prev_timestamp_want)
            | (merged.prev_timestamp.isna() & merged.prev_timestamp_want.isna())).all()


def test_segments_across_small_buckets(spark, odd_readings):
    c = rd.collapsed_min(odd_readings, bucket_seconds=3600)
    p = seq.with_previous(c, ["station"], ["timestamp"], ["temperature"], bucket_seconds=3600)
    p = p.withColumn("_start", F.col("prev_temperature").isNull() | (F.col("temperature") != F.col("prev_temperature")))
    got = seq.with_segment_ids(p, ["station"], ["timestamp"], "_start", bucket_seconds=3600)
    runs = got.groupBy("station", "segment").agg(F.count(F.lit(1)).alias("n")).toPandas()
    pdf = c.select("station", "timestamp", "temperature").toPandas().sort_values(["station", "timestamp"])
    pdf["start"] = pdf.groupby("station")["temperature"].shift(1) != pdf["temperature"]
    pdf["seg"] = pdf.groupby("station")["start"].cumsum()
    want = pdf.groupby(["station", "seg"]).size()
    assert sorted(runs.n.tolist()) == sorted(want.tolist())


def test_ewma_matches_sequential_recursion(spark, odd_readings):
    got = rd.ewma_temperature(odd_readings, alpha=0.3).toPandas().sort_values(["station", "timestamp"])
    c = rd.collapsed_mean(odd_readings).select("station", "timestamp", "temperature").toPandas()
    c = c.sort_values(["station", "timestamp"])
    c["want"] = c.groupby("station")["temperature"].transform(lambda s: s.ewm(alpha=0.3, adjust=False).mean())
    m = got.merge(c, on=["station", "timestamp"])
    assert len(m) == len(c) == len(got)
    assert (m.ewma - m.want).abs().max() < 1e-9


def test_rolling_24h_matches_pandas(spark, odd_readings):
    got = rd.rolling_24h_mean(odd_readings).toPandas()
    c = rd.collapsed_mean(odd_readings).select("station", "timestamp", "temperature").toPandas()
    want = []
    for _, r in c.iterrows():
        w = c[(c.station == r.station) & (c.timestamp > r.timestamp - pd.Timedelta(hours=24))
              & (c.timestamp <= r.timestamp)]
        want.append((r.station, r.timestamp, len(w), w.temperature.mean()))
    want = pd.DataFrame(want, columns=["station", "timestamp", "n", "m"])
    m = got.merge(want, on=["station", "timestamp"])
    assert len(m) == len(want) == len(got)
    assert (m.n_24h == m.n).all() and (m.mean_24h - m.m).abs().max() < 1e-9


def test_sessions_and_gaps_agree(spark, odd_readings):
    gaps = rd.station_reporting_gaps(odd_readings).count()
    sessions = rd.station_activity_sessions(odd_readings)
    stations = rd.station_times(odd_readings).select("station").distinct().count()
    assert sessions.count() == gaps + stations
    assert sessions.agg(F.sum("readings")).first()[0] == rd.station_times(odd_readings).count()
