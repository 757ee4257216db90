from __future__ import annotations

from pyspark.sql import functions as F

from sensorfeed.llm.languages import identify_languages, train_filter
from tests.conftest import scale_dir

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_documents_are_told_apart(spark):
    documents = spark.read.parquet(scale_dir("sf0.01") + "/documents.parquet")
    model = train_filter(documents.where("doc_id % 3 <> 1"))
    named = identify_languages(documents.where("doc_id % 3 = 1 and text is not null and length(text) > 100"), model)
    right, n = named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count(F.lit(1))).first()
    assert n > 200 and right > 0.98


def test_odd_texts_have_defined_results(spark):
    learned = spark.createDataFrame([(i, "the cat and the dog", "en") for i in range(3)] + [(9, "der hund und die katze", "de"),
                                    (10, None, "fr"), (11, "le chat", None)], SCHEMA)
    odd = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "12 + 30 !", ""), (4, "猫", ""), (5, "Die Katze", ""), (5, "Die Katze", "")], SCHEMA)
    got = [(r["doc_id"], r["lang_pred"]) for r in identify_languages(odd, train_filter(learned)).orderBy("doc_id").collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    assert {r["lang_pred"] for r in identify_languages(odd, train_filter(learned.limit(0))).collect()} == {"und"}
    assert identify_languages(odd.limit(0), train_filter(learned)).count() == 0


def test_more_languages_than_one_slot_has_bits(spark):
    """Made-up languages of one word each."""
    rows = [(i, f"{chr(97 + i % 26) * 4}{chr(97 + i // 26) * 4}", f"l{i:02}") for i in range(90)]
    made = spark.createDataFrame(rows, SCHEMA)
    found = identify_languages(made, train_filter(made)).where("lang <> lang_pred").count()
    assert found == 0
