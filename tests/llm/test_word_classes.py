from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from sensorfeed.llm import word_classes
from tests.llm.made_texts import corpus, words

SCHEMA = "doc_id long, text string"


def test_counts_and_base_score_equal_plain_python(spark, monkeypatch):
    rows = corpus(9)
    training = [r for r in rows if r[0] % 2]
    tokens = {d: [*words(t), b"\nend"] for d, t in rows}
    counts = Counter(w for d, _ in training for w in tokens[d])
    total, kinds = sum(counts.values()), len(counts)
    expected = {d: (len(w), sum(x in counts for x in w), total, sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in w))
                for d, w in tokens.items()}
    made, train = spark.createDataFrame(rows + rows[:3], SCHEMA), spark.createDataFrame(training, SCHEMA)
    for carried in (400_000, 50):  # with and without the join for rare words
        monkeypatch.setattr(word_classes, "CARRIED_WORDS", carried)
        monkeypatch.setattr(word_classes, "UNIT_WORDS", min(carried, 1000))
        got = {r["doc_id"]: r for r in word_classes.class_model_scores(made, train).collect()}
        assert got.keys() == expected.keys()
        for d, (*whole, base) in expected.items():
            assert [got[d]["n_tokens"], got[d]["n_known"], got[d]["train_tokens"]] == whole
            assert math.isclose(got[d]["base_score"], base, rel_tol=1e-9)


def test_classes_predict_unseen_text_better_than_words_alone(spark):
    """Made-up text in which words of two kinds take turns."""
    rng = random.Random(1)
    kinds = [[f"n{i}" for i in range(40)], [f"v{i}" for i in range(40)]]
    rows = [(d, " ".join(rng.choice(kinds[i % 2]) for i in range(60))) for d in range(80)]
    scores = word_classes.class_model_scores(spark.createDataFrame(rows[60:], SCHEMA), spark.createDataFrame(rows[:60], SCHEMA), 4)
    for r in scores.collect():
        assert r["score"] > r["base_score"] + 10


def test_words_beyond_the_most_frequent_have_classes_of_their_own(spark, monkeypatch):
    """Made-up text in which words of two kinds take turns; all end alike, and few are among the most frequent."""
    rng = random.Random(2)
    kinds = [[f"n{i}-end" for i in range(60)], [f"v{i}-end" for i in range(60)]]
    rows = [(d, " ".join(("a", "b")[i % 2] if rng.random() < 0.3 else rng.choice(kinds[i % 2]) for i in range(60))) for d in range(120)]
    rows[110] = (110, rows[110][1] + " never-seen-1 never-seen-2 n1-end")
    monkeypatch.setattr(word_classes, "UNIT_WORDS", 2)
    scores = []
    for carried in (400_000, 40):  # with and without the join for rare words
        monkeypatch.setattr(word_classes, "CARRIED_WORDS", carried)
        made = word_classes.class_model_scores(spark.createDataFrame(rows[100:], SCHEMA), spark.createDataFrame(rows[:100], SCHEMA), 4)
        scores.append({r["doc_id"]: (r["score"], r["base_score"]) for r in made.collect()})
    for d, (score, base) in scores[0].items():
        assert score > base + 10
        assert math.isclose(score, scores[1][d][0], rel_tol=1e-9)


def test_exchange_finds_the_two_kinds():
    pairs = np.zeros((8, 8))
    pairs[:4, 4:] = pairs[4:, :4] = 10 + np.arange(4)
    of = word_classes.exchange_classes(pairs, 2)
    assert len(set(of[:4])) == len(set(of[4:])) == 1 and of[0] != of[4]


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, None)], SCHEMA)
    got = word_classes.class_model_scores(rows, rows.limit(0)).collect()
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"]) for r in got} == {(1, 3, 0, 0.0), (2, 1, 0, 0.0)}
    assert word_classes.class_model_scores(rows.limit(0), rows).count() == 0
