"""The corpus operators applied to whole tables of a source folder.

Every function takes ``(spark, source_dir)`` and returns one row per document,
page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.contamination import find_contamination
from rebuy.llm.language import fit_languages, held_out, identify_languages
from rebuy.llm.license_scan import find_licenses
from rebuy.llm.line_dedup import deduplicate_lines
from rebuy.llm.main_text import extract_main_text
from rebuy.llm.mixing import mix_sources, prose_quality
from rebuy.llm.near_duplicates import near_duplicates
from rebuy.llm.token_store import read_tokens, write_tokens
from rebuy.llm.toxicity import fit_toxicity, score_toxicity
from rebuy.llm.web_archives import read_archives, write_archives
from rebuy.sources.store import run_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with at least 80% of their word pairs in common, and which one of each to keep."""
    groups = near_duplicates(_table(spark, source_dir, "documents"), words=2, percent=80)
    kept = F.col("component_id").isNull() | (F.col("doc_id") == F.col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a 5:2:1 mix of the sources takes of each document, cleaner prose first."""
    docs = _table(spark, source_dir, "documents")
    return mix_sources(docs, prose_quality(F.col("text")), weights=(5.0, 2.0, 1.0), epochs=3)


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files written."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_tokens(_table(spark, source_dir, "documents"), run_path(spark, "tokens"), tokenizer, end_id=1)
    return read_tokens(manifest, digest=True)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What web archives of all pages hold: one record per page, equal payloads stored once."""
    packages = write_archives(_table(spark, source_dir, "pages"), run_path(spark, "archives"))
    records = read_archives(packages, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    kept_out = held_out(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, fit_languages(docs.filter(~kept_out)))
    return found.select("doc_id", kept_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document and the labelled ones most like it, learned from four fifths of the labels."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    kept_out = held_out(F.col("doc_id"), 5, 0)
    labels = _table(spark, source_dir, "labels").filter(~kept_out).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", kept_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has too, exactly or nearly."""
    return deduplicate_lines(_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the passage and how much of the item it covers."""
    return find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document names or quotes, and where their usual phrases stand."""
    found = find_licenses(_table(spark, source_dir, "documents")).withColumn("phrases", F.filter("matches", lambda m: m["exact"]))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(matches)["label"])), ",")

    starts = F.col("phrases")["first_word"]
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["share"]), F.lit(0.0)).alias("score"),
        "matches",
    )
