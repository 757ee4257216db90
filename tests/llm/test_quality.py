from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorfeed.llm.quality import _sums, judge_quality, perplexities, train
from sensorfeed.workspace import new_run_dir
from tests.conftest import scale_dir

TEXTS = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog sat", "the cat saw the dog", "a dog saw a cat on a mat", None]


def plain_model(texts):
    """Interpolated modified Kneser-Ney in plain Python: the probability of a word after two others."""
    counts = [Counter(), Counter(), Counter()]
    for text in texts:
        w = ["<", "<", *(text or "").split(), ">"]
        counts[2].update(tuple(w[i - 2:i + 1]) for i in range(2, len(w)))
    counts[1] = Counter(g[1:] for g in counts[2])
    counts[0] = Counter(g[1:] for g in counts[1])
    discounts, totals, rests = [], [], []
    for table in counts:
        of = Counter(table.values())
        y = of[1] / (of[1] + 2 * of[2]) if of[1] else 0.5
        d = [min(max(k - (k + 1) * y * of[k + 1] / of[k], 0.1), k - 0.1) if of[k] and of[k + 1] else k * 0.5 for k in (1, 2, 3)]
        total, rest = Counter(), defaultdict(float)
        for gram, n in table.items():
            total[gram[:-1]] += n
            rest[gram[:-1]] += d[min(n, 3) - 1]
        discounts.append(d)
        totals.append(total)
        rests.append(rest)

    def probability(gram):
        p = 1 / (len(counts[0]) + 1)
        for k in range(3):
            own = gram[2 - k:]
            total = totals[k][own[:-1]]
            if total:
                n = counts[k][own]
                p = (n - discounts[k][min(n, 3) - 1] if n else 0) / total + rests[k][own[:-1]] / total * p
        return p

    return probability


def test_perplexities_equal_plain_python(spark):
    probability = plain_model(TEXTS)
    tried = ["the cat sat", "a dog on the moon", "moon", "", None, "THE  CAT\nsat"]
    model = train(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    made = spark.createDataFrame(list(enumerate(tried)), "doc_id int, text string")
    for r in perplexities(made, model).collect():
        w = ["<", "<", *(tried[r["doc_id"]] or "").lower().split(), ">"]
        logs = [math.log10(probability(tuple(w[i - 2:i + 1]))) for i in range(2, len(w))]
        assert r["perplexity"] == pytest.approx(10 ** (-sum(logs) / len(logs)), rel=1e-4)


def test_junk_goes_and_trusted_documents_stay(spark):
    folder = scale_dir("sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(documents, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("keep").cast("double")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.3


def test_rare_languages_and_those_without_labels_stay(spark):
    rng = random.Random(8)
    rows = []  # words made up for the test, different ones for each language
    for lang, n in [("common", 3000), ("rare", 30), ("unlabelled", 20)]:
        rows += [(len(rows) + i, " ".join(f"{lang}{rng.randrange(40)}" for _ in range(40)), lang) for i in range(n)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = made.where("lang <> 'unlabelled'").selectExpr("doc_id", "1 quality", "0 toxic")
    judged = judge_quality(made, labels).groupBy("lang").agg(F.avg(F.col("keep").cast("double")).alias("kept"))
    kept = {r["lang"]: r["kept"] for r in judged.collect()}
    assert kept["unlabelled"] == 1 and min(kept.values()) > 0.95


def test_without_trusted_documents_all_is_kept(spark):
    made = spark.createDataFrame([(1, "a b", None), (None, None, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int")
    assert [r["keep"] for r in judge_quality(made, labels).collect()] == [True, True]
    assert judge_quality(made.limit(0), labels).count() == 0


def test_every_trusted_document_teaches_the_model(spark):
    """A dozen texts share words that no other text has, all made up for the test; a model of a few texts would know few of them."""
    rng = random.Random(3)
    rows = [(-1, " ".join(f"new{i}" for i in range(30)), "en")]
    for topic in range(1500):
        rows += [(len(rows) + i, " ".join(f"w{topic}x{rng.randrange(6)}" for _ in range(30)), "en") for i in range(12)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = judge_quality(made, made.where("doc_id > 0").selectExpr("doc_id", "1 quality", "0 toxic"))
    found = judged.agg(F.percentile("perplexity", 0.98), F.max_by("perplexity", -F.col("doc_id")), F.count("*")).first()
    assert found[0] < found[1] / 10 and found[2] == len(rows)


def test_rare_ngrams_are_joined_and_copies_change_nothing(spark, monkeypatch):
    model = train(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    made = spark.createDataFrame([(1, "the cat sat on a log"), (2, "a dog"), (2, "a dog")], "doc_id int, text string")
    looked_up = sorted(r["perplexity"] for r in perplexities(made, model).collect())
    monkeypatch.setattr("sensorfeed.llm.quality.FREQUENT", 0)
    model = train(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    assert len(model.frequent[0]) == 0
    assert sorted(r["perplexity"] for r in perplexities(made, model).collect()) == pytest.approx(looked_up)


def test_tables_of_ngrams_are_removed(spark):
    folder = os.path.dirname(new_run_dir(spark, "any")).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    tables = {t.name for t in spark.catalog.listTables()}
    made = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    judged = judge_quality(made, made.selectExpr("doc_id", "1 quality", "0 toxic"))
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert left and not left & {"lessons", "ngrams", "contexts", "weights"}
    assert {t.name for t in spark.catalog.listTables()} == tables
    assert judged.where("perplexity > 1").count() == len(TEXTS)


def test_a_text_has_one_sum_however_many_parts_the_model_has(spark, monkeypatch):
    monkeypatch.setattr("sensorfeed.llm.quality.FREQUENT", 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        model = train(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
        texts = spark.createDataFrame(list(enumerate(TEXTS)), "_text long, text string")
        sums = _sums(texts, model, spark.sparkContext.broadcast(model.frequent)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r["_text"], r["tokens"]) for r in sums) == [(i, len((t or "").split()) + 1) for i, t in enumerate(TEXTS)]
