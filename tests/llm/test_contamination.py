from __future__ import annotations

import random

import pytest

from sensorfeed.llm import contamination
from sensorfeed.llm.contamination import benchmark_matches
from tests.llm.made_texts import sentence, words


def test_finds_items_whole_or_nearly_so_and_nothing_else(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, n)) for i, n in enumerate([6, 20, 40, 80, 40])]
    docs, expected = [], {}
    for d in range(60):
        before, after = sentence(rng, rng.randrange(50)), sentence(rng, rng.randrange(50))
        item, text = rng.choice(items)
        w = text.split()
        kind = d % 4
        if kind == 1:  # one word changed near the end: few shingles lost
            w[-1] = "changed"
        if kind == 2:  # half of it only
            w = w[: len(w) // 2]
        if kind < 2 and (kind == 0 or len(w) > 12):
            expected[d] = item, len(words(before))
        if kind == 3:
            w = sentence(rng, 40).split()
        elif kind == 1 and len(w) <= 12:
            w = []
        docs.append((d, f"{before}\n{' '.join(w).replace('a', 'A')}  {after}", 0.5))
    docs += [(100, None, 0.0), (101, "", 0.0), (102, items[1][1], 0.0), (102, items[1][1], 0.0)]
    items += [(7, None), (8, ""), (9, "too short")]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string, similarity double"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["item_id"], r["first_word"]) for r in found if r["doc_id"] < 100} == expected
    assert [r["item_id"] for r in found if r["doc_id"] >= 100] == [1, 1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert benchmark_matches(docs, items).count() == 0
    assert benchmark_matches(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def best_similarities(items, text, size=5):
    """{item: best unweighted similarity} over every window of each item's size, for items without common shingles."""
    def cut(w):
        return [tuple(w[i:i + size]) for i in range(len(w) - size + 1)]

    own, out = cut(words(text)), {}
    for item, known in items.items():
        if len(words(known)) < size:
            w, k = words(text), words(known)
            out[item] = float(any(w[i:i + len(k)] == k for i in range(len(w) - len(k) + 1)) and bool(k))
            continue
        known = cut(words(known))
        windows = [set(own[i:i + len(known)]) for i in range(max(1, len(own) - len(known) + 1))]
        out[item] = max(len(w & set(known)) / len(w | set(known)) for w in windows)
    return out


@pytest.mark.parametrize("group", [5000, 7])
def test_repeated_and_short_items_equal_a_look_at_every_window(spark, monkeypatch, group):
    """Items are listed twice, and half of them in a slightly different wording too."""
    monkeypatch.setattr(contamination, "ITEM_GROUP", group)
    rng = random.Random(group)
    texts = [sentence(rng, n) for n in [60] * 12 + [15, 30, 1, 2, 3, 4]]
    items = {10 * i: text for i, text in enumerate(texts)}
    listed = [*items.items(), *((i + 1, text) for i, text in items.items()), (None, texts[0]), (5, " ")]
    docs = {}
    for d in range(120):
        w = rng.choice(texts).split()
        if len(w) > 20 and d % 4:
            w[rng.randrange(len(w))] = "changed"
        docs[d] = " ".join([sentence(rng, rng.randrange(1, 40)), *w, sentence(rng, rng.randrange(1, 40))])
    found = benchmark_matches(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                              spark.createDataFrame(listed, "item_id long, text string")).collect()
    expected = {(d, i) for d, text in docs.items() for i, s in best_similarities(items, text).items() if s >= 0.8 - 1e-9}
    assert {(r["doc_id"], r["item_id"]) for r in found if r["item_id"] is not None and r["item_id"] % 10 == 0} == expected
    assert {(r["doc_id"], r["item_id"] - 1) for r in found if r["item_id"] is not None and r["item_id"] % 10 == 1} == expected
    assert {r["doc_id"] for r in found if r["item_id"] is None} == {d for d, i in expected if i == 0}
