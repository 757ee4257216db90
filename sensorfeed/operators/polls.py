"""Per-endpoint poll sequences: resent bodies, station churn and poll health.

Each endpoint's polls are walked in (polled_at, snapshot_id) order with the
bucketed helpers of :mod:`sensorfeed.operators.sequences`, so one very busy
endpoint is still spread over one task per day of polls.  Bodies are compared
by a digest made before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfeed.functions.timeparts import utc_hour
from sensorfeed.operators import sequences as seq
from sensorfeed.operators import snapshots as snap

ORDER = ["polled_at", "snapshot_id"]


def with_resent_flag(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Status-200 polls with ``resent``: the body equals the endpoint's preceding 200 body.

    ``keep`` names further columns to return.
    """
    ok = snap.successful_responses(responses).select(
        "snapshot_id", "endpoint_id", "polled_at", *(keep or []), F.sha2("body", 256).alias("_digest"))
    p = seq.with_previous(ok, ["endpoint_id"], ORDER, ["snapshot_id", "_digest"])
    resent = F.col("prev_snapshot_id").isNotNull() & F.col("_digest").eqNullSafe(F.col("prev__digest"))
    return p.withColumn("resent", resent).drop("_digest", "prev_snapshot_id", "prev__digest", seq.BUCKET)


def changed_snapshots_only(responses: DataFrame) -> DataFrame:
    """Status-200 polls whose body differs from the endpoint's previous 200 body."""
    return with_resent_flag(responses, ["body"]).where(~F.col("resent")).select(
        "snapshot_id", "endpoint_id", "polled_at", "body"
    )


def snapshot_station_churn(responses: DataFrame) -> DataFrame:
    """Per usable snapshot after an endpoint's first: stations that appeared and vanished."""
    u = snap.reading_station_sets(responses).withColumn("_digest", F.sha2("body", 256)).drop("body")
    p = seq.with_previous(u, ["endpoint_id"], ORDER, ["snapshot_id", "stations", "_digest"])
    return p.where(F.col("prev_snapshot_id").isNotNull()).select(
        "snapshot_id", "endpoint_id", "polled_at",
        F.size(F.array_except("stations", "prev_stations")).cast("long").alias("added"),
        F.size(F.array_except("prev_stations", "stations")).cast("long").alias("removed"),
        F.col("_digest").eqNullSafe(F.col("prev__digest")).alias("same_body"),
    )


def endpoint_poll_health(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per endpoint and UTC hour: polls, successes, failures by kind, usable and resent snapshots.

    The endpoint list is joined last, after aggregation; Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    shaped = snap.shape_snapshots(responses).select("snapshot_id", "endpoint_id", "polled_at", "status", "valid")
    resent = with_resent_flag(responses).select("snapshot_id", "resent")
    d = shaped.join(resent, "snapshot_id", "left")
    agg = d.groupBy("endpoint_id", utc_hour(F.col("polled_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.sum(F.col("status").isNull().cast("long")).alias("failed"),
        F.sum((F.col("status").isNotNull() & (F.col("status") != 200)).cast("long")).alias("http_error"),
        F.sum(F.coalesce(F.col("valid"), F.lit(False)).cast("long")).alias("usable"),
        F.sum(F.coalesce(F.col("resent"), F.lit(False)).cast("long")).alias("resent"),
    )
    ep = endpoints.select("endpoint_id", "url", "feed")
    return agg.join(ep, "endpoint_id", "left").select(
        "endpoint_id", "hour", "url", "feed", "polls", "ok", "failed", "http_error", "usable", "resent"
    )
