"""Runnable jobs over the text tables: each takes a SparkSession and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfeed.llm.byte_pairs import decode_ids, encode_text, read_ranks
from sensorfeed.llm.contamination import benchmark_matches
from sensorfeed.llm.languages import identify_languages, train_filter
from sensorfeed.llm.licences import scan_licences
from sensorfeed.llm.main_text import extract_main_text
from sensorfeed.llm.mixing import mix_sources
from sensorfeed.llm.near_copies import near_copy_classes
from sensorfeed.llm.nearest import top_by_inner_product
from sensorfeed.llm.quality import judge_quality
from sensorfeed.llm.repeats import remove_repeats
from sensorfeed.llm.word_classes import class_model_scores


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies, so that one of each class can be kept."""
    return near_copy_classes(_table(spark, folder, "documents"))


def long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all repeated passages of 100 bytes and more takes from each document, and a digest of the rest."""
    cut = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                      F.sha2("repeats.kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one document in three is held out from learning."""
    documents = _table(spark, folder, "documents")
    model = train_filter(documents.where(_fold(3) != 1))
    named = identify_languages(documents.select("doc_id", "text"), model)
    return named.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read all documents so that every source keeps its target weight throughout."""
    return mix_sources(_table(spark, folder, "documents").select("doc_id", "source"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item and where it is."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth one."""
    return top_by_inner_product(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents declare."""
    return scan_licences(_table(spark, folder, "documents"))


def class_model_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a class-based bigram model; one document in seven is held out from learning."""
    documents = _table(spark, folder, "documents")
    scores = class_model_scores(documents, documents.where(_fold(7) != 2))
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like trusted text of their language."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge_quality(documents, _table(spark, folder, "labels")).drop("text")


def token_ids(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to, to compare tokenizations without storing them.

    ``rank_file`` defaults to the multilingual byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, folder, "documents").select("doc_id", encode_text(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
