"""Exact top-k search by inner product over an index of pivots and distances.

One further component gives all indexed vectors the same length, so the largest
inner product is the smallest distance.  Every vector is keyed by its nearest
pivot and its distance from it, and the index is sorted by that key: each run of
rows is an annulus around a pivot.

A query first searches the annuli of its own nearest pivot.  The k-th score found
there bounds the rest: by the triangle inequality no vector of an annulus is
nearer to the query than the gap between the query's distance from the pivot and
the annulus, so annuli with too large a gap are skipped.  All others are compared
in full, as products of small matrices of whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfeed.workspace import written

PIVOTS = 64
ANNULUS_ROWS = 1024
#: Queries are answered in blocks of about this many, which bounds what is sent to the tasks.
QUERY_BLOCK = 20_000


def _matrix(column: pa.Array) -> np.ndarray:
    """Equal-sized binary values as the rows of a matrix of whole numbers."""
    return np.array([np.frombuffer(x.as_buffer(), np.int64) for x in column], dtype=np.float64).reshape(len(column), -1)


def _whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v, square): components as floor(scale * x), for vectors that are complete and finite."""

    def run(batches):
        for batch in batches:
            ids, rows, squares = [], [], []
            for i, x in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = x.values
                if values is None or i is None or values.null_count:
                    continue
                values = values.to_numpy(zero_copy_only=False).astype(np.float64)
                if np.isfinite(values).all():
                    whole = np.floor(scale * values)
                    ids.append(i)
                    rows.append(whole.astype(np.int64).tobytes())
                    squares.append(float(whole @ whole))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(rows, pa.binary()), pa.array(squares, pa.float64())],
                ["vec_id", "v", "square"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id long, v binary, square double")


def _distances(points: np.ndarray, lifts: np.ndarray, pivots: np.ndarray, pivot_lifts: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares + (lifts[:, None] - pivot_lifts) ** 2, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row and their ids, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(queries: pd.DataFrame, vectors: np.ndarray, to_pivots: np.ndarray, longest: float, k: int):
    """A function that answers a block of queries from one partition of the index.

    ``queries`` has ``vec_id``, ``home`` (nearest pivot) and ``floor`` (the k-th score so
    far, minus infinity at first).  In the first pass, where ``floor`` is unknown, a query
    looks at its home pivot only, later at all others.
    """
    own = queries["vec_id"].to_numpy()
    home = queries["home"].to_numpy()
    first = "floor" not in queries
    squares = (vectors**2).sum(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.full(len(own), -np.inf) if first else queries["floor"].to_numpy().copy()
        best = np.full((len(own), k), -np.inf), np.full((len(own), k), np.iinfo(np.int64).max)
        for batch in batches:
            pivot, distance, ids = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1]))
            cuts = np.unique(np.concatenate([np.arange(a, b, ANNULUS_ROWS) for a, b in
                                             zip(cuts, np.append(cuts[1:], len(pivot)), strict=True)] + [[len(pivot)]]))
            for a, b in zip(cuts[:-1].astype(int), cuts[1:].astype(int), strict=True):
                away = to_pivots[:, pivot[a]]
                # files of the index can be read in any order, so the ends of a run need not be its extremes
                gap = np.maximum(0, np.maximum(distance[a:b].min() - away, away - distance[a:b].max()))
                most = (squares + longest - gap**2) / 2
                near = np.flatnonzero(((home == pivot[a]) if first else (home != pivot[a])) & (most >= floor - 1e-3))
                if not len(near):
                    continue
                order = np.argsort(ids[a:b], kind="stable")
                members = ids[a:b][order]
                scores = vectors[near] @ _matrix(batch.column(3).slice(a, b - a))[order].T
                scores[own[near][:, None] == members] = -np.inf
                if len(members) > k:  # ties go to the smaller id: equal scores are told apart by place
                    placed = np.where(np.isfinite(scores), scores, -2.0**50) * len(members) - np.arange(len(members))
                    top = np.argpartition(-placed, k - 1, axis=1)[:, :k]
                    scores, members = np.take_along_axis(scores, top, 1), members[top]
                else:
                    members = np.broadcast_to(members, scores.shape)
                both = _best(np.hstack([best[0][near], scores]), np.hstack([best[1][near], members]), k)
                best[0][near], best[1][near] = both
                floor[near] = np.maximum(floor[near], both[0][:, -1])
        row, place = np.nonzero(np.isfinite(best[0]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[row]), pa.array(best[1][row, place]), pa.array(best[0][row, place].astype(np.int64))],
            ["query_id", "vec_id", "score"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_by_inner_product(vectors: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other vectors with the highest score for each query.

    ``vectors`` has (vec_id, embedding); ``is_query`` is a condition on vec_id.  The score is the inner product of floor(scale * x).  Equal scores rank by vec_id.  A vector that
    is null, or has a null or non-finite component, or another length than most, takes no part.  With fewer than ``k`` others, all are returned.
    """
    spark = vectors.sparkSession
    whole = written(_whole_vectors(vectors, scale), "whole-vectors")
    schema = "query_id long, vec_id long, score long"
    lengths = whole.groupBy(F.octet_length("v").alias("bytes")).agg(F.count(F.lit(1)).alias("n"), F.max("square").alias("square"))
    usual = lengths.orderBy(F.desc("n"), "bytes").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest = usual["square"]
    whole = whole.where(F.octet_length("v") == usual["bytes"])
    # the smallest hashes among distinct vectors: a sample that copies cannot fill
    chosen = whole.select("v").distinct().orderBy(F.xxhash64("v")).limit(PIVOTS).toArrow().column(0).combine_chunks()
    pivots = _matrix(chosen)
    pivot_lifts = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))

    def place(batches):
        for batch in batches:
            points = _matrix(batch.column(1))
            if len(points):
                away = _distances(points, np.sqrt(np.maximum(longest - (points**2).sum(1), 0)), pivots, pivot_lifts)
                nearest = away.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest]), batch.column(0),
                     batch.column(1)], ["pivot", "distance", "vec_id", "v"])

    index = whole.select("vec_id", "v").mapInArrow(place, "pivot int, distance double, vec_id long, v binary")
    index = written(index.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id"),
                    "annuli")

    asked = whole.where(is_query)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    answers = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "v").toArrow().combine_chunks()
        if not part.num_rows:
            continue
        points = _matrix(part.column(1).combine_chunks())
        away = _distances(points, np.zeros(len(points)), pivots, pivot_lifts)
        queries = pd.DataFrame({"vec_id": part.column(0).to_numpy(), "home": away.argmin(1)})
        near = written(_ranked(index.mapInArrow(_search(queries, points, away, longest, k), schema), k).drop("rank"), "near")
        floors = near.groupBy("query_id").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
        floors = floors.select("query_id", "floor").toPandas().set_index("query_id")["floor"]
        queries["floor"] = queries["vec_id"].map(floors).astype(float).fillna(-np.inf)
        far = index.mapInArrow(_search(queries, points, away, longest, k), schema)
        answers = answers.unionByName(near).unionByName(far)
    return _ranked(answers, k).select("query_id", "rank", "vec_id", "score")
