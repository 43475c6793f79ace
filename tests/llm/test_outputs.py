"""Mixing, token files, web archives and main texts: targets and exact round trips."""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rebuy.llm.main_text import extract_main_text
from rebuy.llm.mixing import mix_sources
from rebuy.llm.token_store import Encoder, TokenFile, read_tokens, write_tokens
from rebuy.llm.web_archives import read_archives, write_archives
from tests.llm.conftest import prose


def test_sources_reach_their_targets(spark):
    # Source b is small, so it is repeated three times and the rest goes to the others.
    rows = [(i, prose(i, 20), "b" if i < 20 else "a" if i < 500 else None) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, F.lit(1.0), weights=(1.0, 8.0, 1.0), epochs=3)
    found = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("n"), F.max(F.col("taken") / F.col("size")).alias("most"))
    found = {r["source"]: r for r in found.collect()}
    assert found["b"]["t"] == found["b"]["n"] == 3 * 20 * 20
    assert sum(r["t"] for r in found.values()) == pytest.approx(20_000)
    assert all(abs(r["t"] - r["n"]) <= 20 and r["most"] <= 3 for r in found.values())
    again = mix_sources(docs.repartition(7), F.lit(1.0), weights=(1.0, 8.0, 1.0), epochs=3)
    assert mixed.exceptAll(again).isEmpty()


def test_odd_rows_are_mixed(odd_docs, no_docs):
    rows = mix_sources(odd_docs, F.lit(1.0)).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["size"] == r["taken"] == 0 for r in rows if r["doc_id"] in (4, 5, 6))
    assert mix_sources(no_docs, F.lit(1.0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """A tokenizer that knows a few whole words."""
    path = tmp_path_factory.mktemp("tokenizer") / "words.json"
    model = {"type": "WordLevel", "vocab": {"?": 0, "one": 2, "ONE": 3}, "unk_token": "?"}
    parts = {k: None for k in ("truncation", "padding", "normalizer", "post_processor", "decoder")}
    path.write_text(json.dumps({"version": "1.0", **parts, "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}, "model": model}))
    return str(path)


def test_tokens_are_read_back(odd_docs, no_docs, tokenizer, tmp_path):
    manifest = write_tokens(odd_docs, str(tmp_path / "tokens"), tokenizer, end_id=1)
    rows = sorted(read_tokens(manifest).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, None, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert all(b["start"] == a["start"] + a["n_tokens"] for a, b in zip(rows, rows[1:], strict=False))
    ids = {r["doc_id"]: r["ids"] for r in rows}
    assert ids[4] == ids[5] == ids[6] == [1] and ids[9] == [2, 1] and ids[10] == [3, 1] and len(ids[7]) == 40_001
    holder = next(f for f in (TokenFile(r["file"]) for r in manifest.collect()) if 9 in f.doc_ids)
    assert holder.tokens(9).tolist() == [2, 1]
    assert read_tokens(write_tokens(no_docs, str(tmp_path / "none"), tokenizer, end_id=1)).count() == 0


def test_archives_are_read_back(spark, tmp_path):
    page = "<p>é</p>" * 300
    rows = [(1, "http://a/%0A\n", page), (2, None, page), (3, "http://b", "small"), (4, "http://c", "small"), (5, "u", None), (None, "http://d", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in read_archives(write_archives(pages, str(tmp_path / "a"))).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items() if i} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }
    for page_id, url, html in rows:
        data, r = (html or "").encode(), found[page_id]
        assert (r["url"], r["payload_bytes"], r["payload_digest"]) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert r["payload"] == (None if r["record_type"] == "revisit" else data)
    assert read_archives(write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0


def test_main_text_leaves_the_template_out(spark):
    frame = "<html><head><title>t</title></head><body><nav>Home News</nav><div class='page'>{}</div><div class='sidebar'>Read also</div><footer>Imprint</footer></body></html>"
    rows = [(i, f"http://host/{i}", frame.format(f"<h1>Title {i}</h1><p>{prose(i)} &amp; <b>bo</b>ld</p><script>x()</script>")) for i in range(5)]
    rows += [(8, None, None), (None, "nonsense", "<p>loose"), (9, "http://host/9", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert all(found[i] == f"Title {i} {prose(i)} & bold" for i in range(5))
    assert (found[8], found[None], found[9]) == ("", "loose", "")
    assert extract_main_text(pages.limit(0)).count() == 0


def test_main_text_goes_by_whole_names_and_by_repetition(spark):
    # Made-up pages: attributes that only mention such words, and a notice without any name inside every article.
    kept = [
        '<div style="overflow:hidden">{}</div>', '<p title="the hidden valley">{}</p>', '<div data-id="comment-policy">{}</div>',
        '<section class="related-work">{}</section>', '<div class="social-history">{}</div>', "<p>{}</p>",
    ]
    notice = "<p>Please read our <i>rules</i> first.</p>"
    frame = "<body><nav>Home</nav><article><p>{}</p>{}{}<div class='comment-list'>Nice!</div><div class='cookie-notice'>Ok?</div></article></body>"
    rows = [(i, f"http://host/{i}", frame.format(prose(i), notice, k.format(f"More {i}"))) for i, k in enumerate(kept)]
    rows += [(10 + i, f"http://small/{i}", frame.format(prose(i), notice, "")) for i in range(2)]
    rows += [(20 + i, f"http://copies/{i}", frame.format(prose(1), notice, "")) for i in range(8)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: found[i] for i in range(6)} == {i: f"{prose(i)} More {i}" for i in range(6)}
    assert found[10] == f"{prose(0)} Please read our rules first."  # two pages don't show a template
    assert {found[20 + i] for i in range(8)} == {f"{prose(1)} Please read our rules first."}  # copies of one page neither


def test_ids_equal_the_tokenizers_whatever_words_came_before():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Encoder(path)
    assert encoder.by_word
    texts = ["a <|ENDOFTEXT|> b", prose(1), "a <|endoftext|> b", "x<|endoftext|>y", None, "", "<|EndOfText|>", prose(1).upper(), "It's 12 caf\u00e9s \U0001f600"]
    for part in (texts, texts[::-1], texts[:1], texts[2:3]):
        expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in part]
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode(pa.array(part))] == expected
