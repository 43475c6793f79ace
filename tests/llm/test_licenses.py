"""Licence notices, exact and edited, against a search without filters."""

from __future__ import annotations

import re

from rebuy.llm.license_scan import find_licenses
from rebuy.llm.license_texts import PHRASES, TEMPLATES
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _blocks(words: list[str], template: str) -> bool:
    """Whether any block of twice the template's length, one starting at each of its lengths, holds 80% of its words."""
    own = _words(template)
    blocks = (set(words[i : i + 2 * len(own)]) for i in range(-len(own), len(words), len(own)) if i + 2 * len(own) > 0)
    return any(len(b & set(own)) >= 0.8 * len(set(own)) for b in blocks)


def test_phrases_and_templates_equal_a_plain_search(spark):
    notices = [t for _, t in TEMPLATES]
    texts = [None, "", " \n", prose(1), "UNDER-THE/MIT license under the mit under the MIT License", "apache license version", "cc by nc " * 3000]
    texts += [f"{prose(i)} {t}\n{prose(i + 1)}" for i, t in enumerate(notices)]
    texts += [" ".join(w for j, w in enumerate(t.split()) if j % 7) for t in notices]
    texts += [" ".join(w for j, w in enumerate(t.split()) if j % 3) for t in notices]
    texts += [prose(9, 30_000) + " Released under the MIT License. " + prose(8, 30_000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, matches string, label int")
    docs = docs.union(docs.filter("doc_id = 4"))
    rows = find_licenses(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = _words(texts[row["doc_id"]] or "")
        assert row["n_words"] == len(words)
        places = {(label, i) for label, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()}
        assert {(m["label"], m["first_word"]) for m in row["matches"] if m["exact"]} == places
        assert {m["label"] for m in row["matches"] if not m["exact"]} == {label for label, t in TEMPLATES if _blocks(words, t)}


def test_no_documents(no_docs):
    assert find_licenses(no_docs).collect() == []
