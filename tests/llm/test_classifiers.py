"""Languages, toxicity and benchmark leaks on planted texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from rebuy.llm.contamination import find_contamination
from rebuy.llm.language import fit_languages, held_out, identify_languages
from rebuy.llm.toxicity import fit_toxicity, score_toxicity
from tests.conftest import table_dir
from tests.llm.conftest import prose


def test_held_out_languages_are_recognised(spark):
    docs = spark.read.parquet(f"{table_dir('sf0.01')}/documents.parquet")
    hidden = held_out(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, fit_languages(docs.filter(~hidden)))
    checked = found.join(docs.filter(hidden & F.col("lang").isNotNull()).select("doc_id", "lang"), "doc_id")
    assert checked.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_odd_texts_have_no_language(odd_docs, no_docs):
    model = fit_languages(odd_docs)
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["lang_pred"] == "und" and r["rejected"] and r["score"] == 0 for r in rows if r["doc_id"] in (4, 5, 6, 11))
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (1, 7)} == {"en"}
    assert fit_languages(no_docs) is None
    assert {r["lang_pred"] for r in identify_languages(odd_docs, None).collect()} == {"und"}


def test_long_texts_without_letters_have_no_language(spark, odd_docs):
    signs = ["\u2014" * 100, "\U0001f600 " * 300, "\u2500\u2502" * 5000]
    docs = spark.createDataFrame([*enumerate(signs), (3, signs[2] + "\u00e9")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in identify_languages(docs, fit_languages(odd_docs)).collect()}
    assert all(found[i]["lang_pred"] == "und" and found[i]["rejected"] and found[i]["score"] == 0 for i in range(3))
    assert found[3]["lang_pred"] == "en"


def test_held_out_toxic_texts_score_high(spark):
    # Made-up labels: texts with an invented insult are toxic.
    rows = [(i, prose(i, 30) + (" zorgblat grumpf" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = fit_toxicity(docs, docs.filter("doc_id < 240"))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs.filter("doc_id >= 240"), index).collect()}
    assert all((s >= 0.5) == (i % 3 == 0) for i, s in scores.items())


def test_odd_texts_have_a_toxicity(odd_docs, no_docs):
    index = fit_toxicity(odd_docs, odd_docs.withColumn("toxic", F.col("doc_id") % 2))
    rows = score_toxicity(odd_docs, index).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert fit_toxicity(no_docs, no_docs.withColumn("toxic", F.lit(1))) is None
    assert {r["score"] for r in score_toxicity(odd_docs, None).collect()} == {0.0}


def test_copied_and_edited_items_are_found_in_place(spark, odd_docs, no_docs):
    item = prose(11, 40)
    words = item.split()
    words[7], words[23] = "changed", "also"
    docs = [(1, f"{prose(12)} é {item} {prose(13)}"), (2, f"{prose(14)}\n{' '.join(words)}"), (3, prose(15)), (4, None)]
    benchmark = spark.createDataFrame([(70, item), (71, None), (72, ""), (None, prose(16, 30))], "item_id long, text string")
    texts = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in find_contamination(texts, benchmark).collect()}
    assert set(found) == {(1, 70), (2, 70)}
    copy = found[1, 70]
    assert copy["score"] == 1 and docs[0][1].encode()[copy["first_byte"] : copy["end_byte"]].decode() == item
    assert 0.8 < found[2, 70]["score"] < 1
    assert find_contamination(no_docs, benchmark).count() == 0
    assert find_contamination(odd_docs, benchmark.limit(0)).count() == 0
