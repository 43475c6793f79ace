"""From raw documents to a tokenized training corpus, in stages.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it
keeps, with the columns they came with; the last returns where the token ids of
each document lie. ``source_dir`` holds the other tables, here ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.contamination import find_contamination
from rebuy.llm.language import fit_languages, identify_languages
from rebuy.llm.mixing import mix_sources, prose_quality
from rebuy.llm.near_duplicates import without_near_duplicates
from rebuy.llm.tables import saved
from rebuy.llm.token_store import read_tokens, write_tokens
from rebuy.sources.store import run_path


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without those that have no letters or resemble no known language."""
    found = identify_languages(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"), fit_languages(docs))
    rejected = found.filter("rejected").select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(rejected, F.xxhash64("doc_id", "text") == F.col("_row"), "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words."""
    return without_near_duplicates(docs, words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without those that contain benchmark items, copied or edited."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    leaks = find_contamination(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"), benchmark)
    leaks = leaks.select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(leaks, F.xxhash64("doc_id", "text") == F.col("_row"), "left_anti")


def weighted_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that a 5:2:1 mix of the sources takes, each as often as it takes them."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", "source")
    mixed = mix_sources(rows, prose_quality(F.col("text")), weights=(5.0, 2.0, 1.0), epochs=3)
    copies = mixed.filter("taken > 0").groupBy(F.col("doc_id").alias("_row")).agg(F.max(F.expr("taken div size")).alias("_copies"))
    taken = docs.join(copies, F.xxhash64("doc_id", "text") == F.col("_row"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents in seekable files, and where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_tokens(write_tokens(docs, run_path(spark, "corpus"), tokenizer, end_id=1), digest=True)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("source mix", weighted_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
