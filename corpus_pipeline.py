"""From raw documents to a training mixture, one written table after another.

``STAGES`` names the steps in order.  Each takes the documents that the step before it
left and the folder of input tables, and returns documents with the same columns;
the last one adds each document's place in the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfeed.llm.contamination import benchmark_matches
from sensorfeed.llm.mixing import mix_sources
from sensorfeed.llm.near_copies import near_copy_classes
from sensorfeed.llm.quality import judge_quality
from sensorfeed.llm.repeats import remove_repeats
from sensorfeed.workspace import written


def readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read much worse than trusted text of their language."""
    return judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("keep").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    others = near_copy_classes(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document or paragraph already has."""
    cut = remove_repeats(docs.drop("n_chars"), result="_left", as_text=True)
    text = F.when(F.col("_left.n_removed") > 0, F.col("_left.kept")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in an order that keeps every source at its target weight."""
    return mix_sources(docs)


STAGES = [
    ("quality", readable),
    ("near copies", one_of_each),
    ("repeats", without_repeats),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
