from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa

from sensorfeed.llm.nearest import _search, top_by_inner_product

SCHEMA = "vec_id long, embedding array<double>, score string"


def test_ranks_equal_a_comparison_of_all(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)], "x") for i in range(300)]
    rows += [(i, rows[0][1], "x") for i in range(300, 360)]  # ties
    odd = [(400, None, "x"), (420, [0.1] * 7 + [None], "x"), (440, [math.nan] * 8, "x"), (460, [0.1] * 3, "x"), (480, [math.inf] * 8, "x")]
    whole = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows}
    expected = set()
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
            expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:20])}
    found = top_by_inner_product(spark.createDataFrame(rows + odd, SCHEMA), "vec_id % 20 = 0")
    assert set(map(tuple, found.collect())) == expected


def test_parts_of_the_index_in_another_order_give_the_same_answer():
    values = np.arange(1, 41)  # one component, all around one pivot at 0; the longest vector is 40
    distance = np.sqrt(2.0) * 40 * np.sqrt(1 - values / 40)  # from a pivot that is the longest vector itself
    order = np.argsort(distance)
    query = pd.DataFrame({"vec_id": [1000], "home": [1], "floor": [40.0 * 38]})

    def found(places):
        rows = pa.RecordBatch.from_arrays(
            [pa.array(np.zeros(len(places), np.int32)), pa.array(distance[places]), pa.array(values[places]),
             pa.array([np.int64(values[i]).tobytes() for i in places], pa.binary())], ["pivot", "distance", "vec_id", "v"])
        search = _search(query, np.array([[40.0]]), np.array([[0.0]]), 1600.0, 3)
        return [b.column(1).to_pylist() for b in search(iter([rows]))]

    assert found(order) == found(np.roll(order, 20)) == [[40, 39, 38]]


def test_few_vectors_and_none(spark):
    assert top_by_inner_product(spark.createDataFrame([], SCHEMA), "vec_id % 20 = 0").count() == 0
    two = spark.createDataFrame([(20, [1.0], "x"), (21, [-1.0], "x")], SCHEMA)
    assert [tuple(r) for r in top_by_inner_product(two, "vec_id % 20 = 0").collect()] == [(20, 1, 21, -4096)]
