"""Fetching and polling snapshot endpoints over HTTP.

``fetch_snapshots`` GETs every URL of an endpoint table once, spread over the
cluster with ``mapInPandas``; a failed request yields a row with an error and
no status, never a failed job.  ``poll_snapshots`` repeats that on a fixed
trigger as a stream and lands every response, so a failed poll does not end
the run.  The transport is a parameter so that tests (or a replay from landed
files) can stand in for the network.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

Transport = Callable[[str, float], tuple[int, str]]

FETCH_SCHEMA = "endpoint_id long, url string, polled_at timestamp, status int, body string, error string"


def urllib_transport(url: str, timeout_s: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body).  HTTP error statuses are returned, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def _fetch_batches(transport: Transport, timeout_s: float, at_once: int):
    def fetch(endpoint_id: int, url: str) -> tuple:
        polled_at = pd.Timestamp.now(tz="UTC")
        # A failed request loses only its own row, never the job.
        try:
            status, body = transport(url, timeout_s)
            return endpoint_id, url, polled_at, status, body, None
        except Exception as exc:
            return endpoint_id, url, polled_at, None, None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as pool:
            for pdf in batches:
                rows = list(pool.map(fetch, pdf["endpoint_id"], pdf["url"]))
                yield pd.DataFrame(rows, columns=["endpoint_id", "url", "polled_at", "status", "body", "error"])

    return run


def fetch_snapshots(endpoints: DataFrame, transport: Transport = urllib_transport,
                    timeout_s: float = 30.0, partitions: int | None = None, at_once: int = 16) -> DataFrame:
    """One GET per endpoint row (``endpoint_id``, ``url``): status, body and error per request.

    Each task has up to ``at_once`` requests under way, so a slow endpoint does not hold up the others.
    """
    n = partitions or endpoints.sparkSession.sparkContext.defaultParallelism
    spread = endpoints.select("endpoint_id", "url").repartition(n)
    return spread.mapInPandas(_fetch_batches(transport, timeout_s, at_once), FETCH_SCHEMA)


def poll_snapshots(endpoints: DataFrame, landed_path: str, checkpoint: str,
                   interval_s: int = 5, duration_s: int = 3600,
                   transport: Transport = urllib_transport, timeout_s: float = 30.0) -> StreamingQuery:
    """Poll every endpoint every ``interval_s`` seconds for ``duration_s`` seconds, landing responses.

    A rate source emits one tick per trigger; each tick fetches every endpoint
    and appends the responses to ``landed_path``.  The run stops after
    ``duration_s`` seconds.  Responses get fresh ``snapshot_id`` values.
    """
    spark = endpoints.sparkSession
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def land(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        got = fetch_snapshots(endpoints, transport, timeout_s)
        got.select(F.expr("xxhash64(uuid())").alias("snapshot_id"), "*").write.mode("append").parquet(landed_path)

    q = (ticks.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
         .trigger(processingTime=f"{interval_s} seconds").start())
    deadline = time.time() + duration_s
    while q.isActive and time.time() < deadline:
        q.awaitTermination(min(5.0, max(0.1, deadline - time.time())))
    q.stop()
    return q
