from __future__ import annotations

import numpy as np
import pytest

from sensorfeed.llm import near_copies
from sensorfeed.llm.components import connected_components
from sensorfeed.llm.near_copies import index_keys, near_copy_classes
from tests.llm.made_texts import corpus, words


def expected_classes(rows):
    """Every pair compared."""
    sets = {}
    for doc, text in rows:
        w = words(text)
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    head = {doc: doc for doc in sets}

    def find(x):
        while head[x] != x:
            x = head[x]
        return x

    docs = sorted(sets)
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                head[max(x, y)] = min(x, y)
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


@pytest.mark.parametrize("seed", [1, 2])
def test_classes_equal_those_of_all_pairs(spark, seed):
    rows = corpus(seed)
    made = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, key string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_classes(made).collect()}
    assert got == expected_classes(rows)


def test_documents_that_are_another_one_plus_new_text(spark):
    rng = np.random.default_rng(3)
    rows = []
    for pair in range(150):  # words made up for the test
        n = int(rng.integers(60, 300))
        text = [f"w{x}" for x in rng.integers(0, 10**9, n + 4)]
        added = [f"w{x}" for x in rng.integers(0, 10**9, int(n * rng.uniform(0.2, 0.26)))]
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join(text + added))]
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected_classes(rows)


def quoting_pages(pages, own):
    """Pages that share a passage of 60 words and have some words of their own, all made up for the test."""
    passage = " ".join(f"p{i}" for i in range(60))
    return [(d, passage + "".join(f" w{d}x{i}" for i in range(own(d)))) for d in range(pages)]


def test_strangers_that_quote_one_passage_are_not_paired(spark, monkeypatch):
    made = []
    pairs_across = near_copies.pairs_across
    monkeypatch.setattr(near_copies, "pairs_across", lambda *a: made.append(pairs_across(*a)) or made[-1])
    rows = quoting_pages(600, lambda d: 9)
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == set(range(600))
    assert made[0].count() < 600


def test_pages_around_one_passage_link_where_little_differs(spark):
    rows = quoting_pages(120, lambda d: d % 16)
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected_classes(rows)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert near_copy_classes(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f")]
    got = sorted(map(tuple, near_copy_classes(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(4, 2, 4), (4, 2, 4), (9, 2, 4), (None, 2, None)]


def test_similar_sets_share_a_key_also_when_all_is_frequent():
    rng = np.random.default_rng(5)
    for n in [3, 7, 30, 63, 64, 200, 700]:
        for _ in range(20):
            common = rng.integers(0, 2**63, n, dtype=np.uint64)
            extra = int(n * 0.25)
            longer = np.unique(np.concatenate([common, rng.integers(0, 2**63, extra, dtype=np.uint64)]))
            frequent = np.sort(np.concatenate([common[: n - n // 10], longer[: extra // 2]]))
            a, b = (index_keys(np.unique(x), np.unique(frequent), 0.8)[0] for x in (common, longer))
            assert np.intersect1d(a, b).size


def test_components_of_a_long_chain_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}
