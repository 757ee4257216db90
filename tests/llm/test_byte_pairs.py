from __future__ import annotations

import os
import random
import unicodedata

import pytest
import tiktoken
from pyspark.sql import functions as F

from sensorfeed.llm.byte_pairs import SPLIT, Encoder, decode_ids, encode_text, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def made_texts(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choice("aabé'sßT漢0 1  \n\t\x1c.-") for _ in range(rng.choice([1, 5, 60, 900]))) for _ in range(400)]
    return texts + ["", " ", "<|endoftext|>", " " * 30_000, "ab" * 20_000, "x" + "=" * 9_999, "a  b", "\n a", "'S's"]


@pytest.mark.parametrize("seed", [1, 2])
def test_ids_equal_those_of_the_library(ranks, library, seed):
    texts = made_texts(seed)
    assert [list(ids) for ids in Encoder(ranks)(texts)] == [library.encode_ordinary(text) for text in texts]


def test_every_character_is_split_as_by_the_library(ranks, library):
    """But for those not assigned yet: the libraries follow different versions of Unicode."""
    every = [chr(c) for c in range(0x30000) if unicodedata.category(chr(c)) not in ("Cs", "Cn")]
    texts = [joint.join(every[i:i + 512]) for i in range(0, len(every), 512) for joint in ("", " ", "a")]
    assert [list(ids) for ids in Encoder(ranks)(texts)] == [library.encode_ordinary(text) for text in texts]


def test_merges_of_a_small_table_are_made_by_rank_from_the_left():
    """A later merge can make a pair of lower rank, which then goes first."""
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 300, b"ab": 400, b"abb": 350, b"aa": 500, b"aaa": 450}
    table = tiktoken.Encoding("small", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 40))) for _ in range(500)]
    assert [list(ids) for ids in Encoder(ranks)(texts)] == [table.encode_ordinary(text) for text in texts]


def test_texts_come_back_unchanged(spark, ranks, library):
    texts = [None, *made_texts(3)]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(3)
    encoded = rows.withColumn("ids", encode_text(F.col("text"), ranks))
    got = encoded.select("n", "ids", decode_ids(F.col("ids"), ranks).alias("back")).collect()
    for row in got:
        assert row["ids"] == library.encode_ordinary(texts[row["n"]] or "")
        assert bytes(row["back"]).decode() == (texts[row["n"]] or "")
    assert len(got) == len(texts)
    assert rows.limit(0).select(encode_text(F.col("text"), ranks)).count() == 0
