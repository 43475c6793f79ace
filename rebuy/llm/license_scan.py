"""Finds licence notices in documents by an exact set-similarity join.

Every template is a set of words, every text is cut into overlapping blocks of
words. A block matches if it holds a given share of the template's words. All
words are ordered by how rare they are in the whole corpus. If k words must be
shared, a matching block holds one of the template's rarest ``size - k + 1``
words (prefix filter) and at least k template words of any kind (length filter),
enough of them no rarer than the first one shared (positional filter). Only the
few blocks that pass are compared word by word, and none that matches is lost.

Phrases are templates all of whose words must be shared; places where the words
stand together in their order are then read off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.license_texts import PHRASES, TEMPLATES
from rebuy.llm.words import LETTERS, word_spans

_MATCH = "label string, first_word long, last_word long, share double, exact boolean"


@dataclass(frozen=True)
class _Template:
    label: str
    words: np.ndarray  # ranks of its words in order
    ranks: np.ndarray  # distinct ranks, rarest first
    needed: int  # how many of them a block must hold
    exact: bool

    @property
    def width(self) -> int:
        """Blocks are twice as long as the text and start at every length, so each run of its length is in one."""
        return len(self.words)


def _hashes(text: str) -> np.ndarray:
    return word_spans(pa.array([text]), LETTERS)[0]


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are in the sorted vocabulary, and which ones they are."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    places = np.flatnonzero(vocabulary[at] == hashes)
    return places, at[places]


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the vocabulary, whose size is that of the templates, occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            total += np.bincount(_known(word_spans(batch.column(0), LETTERS)[0], vocabulary)[1], minlength=len(vocabulary))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counts.collect():
        total[row["word"]] = row["n"]
    return total


def _matches(template: _Template, places: np.ndarray, ranks: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """First word, last word and share of each matching block of one text, given its known words."""
    size, needed = len(template.ranks), template.needed
    rare = places[np.isin(ranks, template.ranks[: size - needed + 1])]
    if not len(rare):
        return
    blocks = np.unique(np.concatenate([rare // template.width, rare // template.width - 1]))
    starts = np.searchsorted(places, blocks * template.width)
    stops = np.searchsorted(places, (blocks + 2) * template.width)
    long_enough = stops - starts >= needed
    for start, stop in zip(starts[long_enough], stops[long_enough], strict=True):
        block = np.unique(ranks[start:stop])
        own = np.searchsorted(template.ranks, block)
        shared = template.ranks[np.minimum(own, size - 1)] == block
        if not shared.any():
            continue
        first = int(np.argmax(shared))
        if min(size - own[first], len(block) - first) < needed or shared.sum() < needed:
            continue
        inside = places[start:stop][np.isin(ranks[start:stop], template.ranks)]
        yield int(inside[0]), int(inside[-1]), float(shared.sum() / size)


def _phrase_places(template: _Template, places: np.ndarray, ranks: np.ndarray) -> list[int]:
    """Where the words of a phrase stand together, looked for in the blocks that hold all of them."""
    found: set[int] = set()
    length = len(template.words)
    for first, last, _ in _matches(template, places, ranks):
        low, high = np.searchsorted(places, [first, last + 1])
        at, word = places[low:high], ranks[low:high]
        if len(at) < length:
            continue
        runs = np.lib.stride_tricks.sliding_window_view(word, length)
        whole = (runs == template.words).all(axis=1) & (at[length - 1 :] - at[: len(at) - length + 1] == length - 1)
        found.update(at[np.flatnonzero(whole)].tolist())
    return sorted(found)


def _merged(spans: Iterable[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Overlapping blocks as one span with the best share."""
    out: list[tuple[int, int, float]] = []
    for first, last, share in spans:
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]), max(share, out[-1][2]))
        else:
            out.append((first, last, share))
    return out


def find_licenses(
    docs: DataFrame,
    phrases: Iterable[tuple[str, str]] = PHRASES,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_words`` and ``matches``: label, first and last word, share and ``exact``.

    ``exact`` matches are places of ``phrases``; the others are the spans of all
    blocks that hold at least ``threshold`` of a template's distinct words. Words
    are runs of letters and digits, A-Z in lower case, counted from 0. Null texts
    are empty and match nothing; every row gives one row, repeated ones too;
    other columns are ignored. The templates travel with the tasks, documents are
    not shuffled.
    """
    texts = [(label, _hashes(text), True) for label, text in phrases] + [(label, _hashes(text), False) for label, text in templates]
    vocabulary = np.unique(np.concatenate([words for _, words, _ in texts]))
    order = np.lexsort((vocabulary, _word_counts(docs, vocabulary)))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    wanted = []
    for label, hashes, exact in texts:
        words = rank[np.searchsorted(vocabulary, hashes)]
        ranks = np.unique(words)
        wanted.append(_Template(label, words, ranks, len(ranks) if exact else ceil(threshold * len(ranks)), exact))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, _, _, counts = word_spans(batch.column(1), LETTERS)
            known, word = _known(hashes, vocabulary)
            ranks = rank[word]
            before = np.cumsum(counts) - counts
            found: list[list[dict]] = []
            for start, count in zip(before, counts, strict=True):
                low, high = np.searchsorted(known, [start, start + count])
                places, own = known[low:high] - start, ranks[low:high]
                matches = []
                for t in wanted if high > low else ():
                    spans = [(p, p + t.width - 1, 1.0) for p in _phrase_places(t, places, own)] if t.exact else _merged(_matches(t, places, own))
                    matches += [dict(label=t.label, first_word=a, last_word=b, share=s, exact=t.exact) for a, b, s in spans]
                found.append(matches)
            kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64()), ("exact", pa.bool_())]))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "matches"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, n_words long, matches array<struct<{_MATCH.replace(' ', ': ').replace(',:', ',')}>>")
