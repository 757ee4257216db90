"""Ordered per-key computations that stay parallel when one key is huge.

A window partitioned only by station sends every row of a station to one
task; when one station holds a large share of the data, that task holds it
all.  These helpers partition by (key, time bucket) instead, so a hot station
is spread over as many tasks as it has buckets, and stitch the bucket edges
through a per-(key, bucket) summary.  The summary has one row per bucket, so
its size follows the time span covered, not the data volume, and the window
over it (partitioned by key) stays small.

All helpers keep the ``_bucket`` column they add, so chained helpers reuse the
same hash partitioning instead of shuffling again; drop it at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfeed.functions.timeparts import bucket_number

DEFAULT_BUCKET_SECONDS = 86_400
BUCKET = "_bucket"


def with_bucket(df: DataFrame, ts: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    if BUCKET in df.columns:
        return df
    return df.withColumn(BUCKET, bucket_number(F.col(ts), bucket_seconds))


def cluster_by_bucket(df: DataFrame, keys: list[str], ts: str,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Hash-partition by (keys, bucket) once, for the per-bucket steps that follow."""
    d = with_bucket(df, ts, bucket_seconds)
    return d.repartition(*keys, BUCKET)


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for every ``c`` in ``carry``: the value on the preceding row of the key.

    ``order[0]`` is the timestamp that defines buckets; further columns break
    ties.  The first row of a key gets NULLs.
    """
    d = with_bucket(df, order[0], bucket_seconds)
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    last = d.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    edges = last.select(
        *part, F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_edge")
    )
    d = d.join(edges, on=part, how="left")
    for c in carry:
        d = d.withColumn(
            prefix + c, F.when(F.col("_rn") == 1, F.col("_edge")[c]).otherwise(F.col(prefix + c))
        )
    return d.drop("_rn", "_edge")


def with_segment_ids(df: DataFrame, keys: list[str], order: list[str], start: str,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS, out: str = "segment") -> DataFrame:
    """Add ``out``: the running count of rows with ``start`` true, per key in order.

    Rows sharing a value form one segment (a run, session or episode), ready
    for ``groupBy(*keys, out)``.
    """
    d = with_bucket(df, order[0], bucket_seconds)
    part = [*keys, BUCKET]
    flag = F.col(start).cast("long")
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_local", F.sum(flag).over(w))
    totals = d.groupBy(*part).agg(F.sum(flag).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    d = d.join(offsets, on=part, how="left")
    return d.withColumn(out, F.col("_offset") + F.col("_local")).drop("_local", "_offset")
