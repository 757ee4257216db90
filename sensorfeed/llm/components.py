"""Connected components of an edge table, as shuffled joins and minimum aggregates.

Each pass points every vertex at the smallest vertex it can see, first across
its larger neighbours, then across its smaller ones, until all components are
stars around their smallest vertex.  The number of passes grows with the
logarithm of the longest chain.  Every pass is written to the shared folder, so
a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfeed.workspace import written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (u, v), u > v, re-pointed at each centre's smallest neighbour."""
    if larger:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges
    smallest = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    pointed = around.where("v > u") if larger else around
    pointed = pointed.join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    if not larger:
        pointed = pointed.unionByName(smallest.withColumnRenamed("low", "v"))
    return pointed.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a long, b long) -> (id, component): each vertex with the smallest vertex it is linked to.

    Loops and repeated edges are allowed; a vertex without an edge to another one is not returned.
    """
    current = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "edges",
    )
    digest = None
    while True:
        # every vertex may have one edge only, to a vertex without such an edge, when all are stars
        state = current.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h"))
        now = tuple(state.first())
        if now == digest or now[0] == 0:
            return current.select(F.col("u").alias("id"), F.col("v").alias("component"))
        digest = now
        current = written(_star(_star(current, larger=True), larger=False), "edges")
