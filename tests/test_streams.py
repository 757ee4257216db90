"""Streams and recovery: restart resumes, replays do not duplicate, fetch failures stay local."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from sensorfeed.sources import http
from tests.conftest import scale_dir


def _landed_topic(spark):
    return spark.read.parquet(scale_dir("sf0.001") + "/topic_messages.parquet")


class Crash(Exception):
    pass


def test_fetch_failures_stay_in_their_row(spark):
    def transport(url, timeout):
        if "bad" in url:
            raise OSError("unreachable")
        return 200, '{"items": []}'

    endpoints = spark.createDataFrame([(1, "http://ok/1"), (2, "http://bad/2")], "endpoint_id long, url string")
    got = {r.endpoint_id: (r.status, r.error is None) for r in http.fetch_snapshots(endpoints, transport).collect()}
    assert got == {1: (200, True), 2: (None, False)}


def test_a_slow_endpoint_does_not_hold_up_the_others(spark):
    def transport(url, timeout):
        time.sleep(1.0)
        return 200, url

    endpoints = spark.createDataFrame([(i, f"http://slow/{i}") for i in range(8)], "endpoint_id long, url string")
    got = http.fetch_snapshots(endpoints, transport, partitions=1).collect()
    assert sorted(r["body"] for r in got) == [f"http://slow/{i}" for i in range(8)]
    starts = [r["polled_at"] for r in got]
    assert (max(starts) - min(starts)).total_seconds() < 1.0


def test_polling_goes_on_after_failed_polls(spark):
    """Every request of the first seconds fails; later ones are landed all the same."""
    landed = os.path.join(tempfile.mkdtemp(prefix="poll-test-"), "landed")
    works_from = time.time() + 6

    def transport(url, timeout):
        if time.time() < works_from:
            raise OSError("unreachable")
        return 200, "{}"

    endpoints = spark.createDataFrame([(1, "http://a"), (2, "http://b")], "endpoint_id long, url string")
    query = http.poll_snapshots(endpoints, landed, landed + "-checkpoint", interval_s=1, duration_s=15, transport=transport)
    assert not query.isActive and query.exception() is None
    polls = spark.read.parquet(landed).collect()
    assert {r["status"] for r in polls} == {None, 200} and {r["endpoint_id"] for r in polls} == {1, 2}
    assert len({r["snapshot_id"] for r in polls}) == len(polls)
