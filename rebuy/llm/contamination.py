"""Benchmark items that training documents contain, also edited or paraphrased.

Word n-grams that an item shares with few documents are its seeds. Documents
that hold seeds are aligned with the item around them by Smith and Waterman's
algorithm over words, and the score says how much of the item the best local
alignment covers.

The benchmark is worked through in blocks of ``BLOCK_ITEMS`` items, so what
travels to the tasks has a fixed size; documents are never shuffled.

Defined results: null and empty texts match nothing; an item shorter than the
seed length is its own seed; rows with a null ``doc_id`` or ``item_id`` are
compared like others; an empty table on either side gives no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.tables import saved
from rebuy.llm.words import LETTERS, runs, word_spans

SEED_WORDS = 3
BLOCK_ITEMS = 5_000
#: A seed may be in this share of all documents, or in four times as many as three quarters of its item's seeds.
COMMON_SHARE = 0.001
MATCH, MISMATCH, GAP = 2, -1, -1
MATCHES = "doc_id long, item_id long, score double, first_byte long, end_byte long"


@dataclass(frozen=True)
class Items:
    """A block of benchmark items: word hashes item after item, and the seeds in order with their items."""

    ids: list[int | None]
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray

    def words_of(self, item: int) -> np.ndarray:
        return self.words[self.starts[item] : self.starts[item] + self.lengths[item]]


def _items(ids: list[int | None], texts: list[str | None]) -> Items:
    words, _, _, counts = word_spans(pa.array(texts, pa.large_string()), LETTERS)
    seeds, _, many = runs(words, counts, SEED_WORDS)
    item = np.repeat(np.arange(len(ids)), many)
    order = np.lexsort((item, seeds))
    return Items(ids, words, np.cumsum(counts) - counts, counts, seeds[order], item[order])


def _document_counts(seeds: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of the partition hold each seed."""
    found = np.zeros(len(seeds), dtype=np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            grams, text, _ = _text_seeds(batch["text"].slice(start, 1000))
            at, hit = _lookup(seeds, grams)
            found += np.bincount(np.unique(text[hit] * len(seeds) + at[hit]) % len(seeds), minlength=len(seeds))
    held = np.flatnonzero(found)
    yield pa.record_batch([pa.array(seeds[held].view(np.int64)), pa.array(found[held])], names=["seed", "documents"])


def _text_seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, _, _, counts = word_spans(texts, LETTERS)
    grams, at, many = runs(words, counts, SEED_WORDS)
    return grams, np.repeat(np.arange(len(texts)), many), at


def _lookup(seeds: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of every gram in the sorted seeds, and whether it is there."""
    # One table look-up rules most grams out before the search.
    marks = np.zeros(1 << 20, dtype=bool)
    marks[seeds >> np.uint64(44)] = True
    at = np.zeros(len(grams), dtype=np.int64)
    hit = marks[grams >> np.uint64(44)]
    at[hit] = np.searchsorted(seeds, grams[hit]).clip(0, len(seeds) - 1)
    hit[hit] = seeds[at[hit]] == grams[hit]
    return at, hit


def aligned(item: np.ndarray, window: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its score as a share of a full match, and the first and end word in the window."""
    steps = np.arange(len(window) + 1)
    above, best, begin = np.zeros(len(window) + 1, dtype=np.int64), (0, 0, 0), steps.copy()
    for word in item:
        diagonal = above[:-1] + np.where(window == word, MATCH, MISMATCH)
        score = np.maximum(above + GAP, 0)
        origin = np.where(above + GAP > 0, begin, steps)
        better = diagonal > score[1:]
        score[1:], origin[1:] = np.where(better, diagonal, score[1:]), np.where(better, begin[:-1], origin[1:])
        # Gaps along the window: the best of all earlier cells less one for each step.
        raised = score - GAP * steps
        top = np.maximum.accumulate(raised)
        source = np.maximum.accumulate(np.where(raised == top, steps, 0))
        along = top + GAP * steps
        origin = np.where(along > score, origin[source], origin)
        above, begin = np.maximum(score, along), origin
        end = int(above.argmax())
        if above[end] > best[0]:
            best = (int(above[end]), int(begin[end]), end)
    return best[0] / (MATCH * max(1, len(item))), best[1], best[2]


def _matches(items: Items, least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    distinct, first = np.unique(items.seeds, return_index=True)
    last = np.append(first[1:], len(items.seeds))
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            words, begins, ends, counts = word_spans(rows["text"], LETTERS)
            grams, at, many = runs(words, counts, SEED_WORDS)
            place, hit = _lookup(distinct, grams)
            if not hit.any():
                continue
            text, at, place = np.repeat(np.arange(len(rows)), many)[hit], at[hit], place[hit]
            # One row per hit and item that has the seed.
            n = (last - first)[place]
            item = items.seed_items[np.repeat(first[place] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            text, at = np.repeat(text, n), np.repeat(at, n)
            stops = np.cumsum(counts)
            starts, out = stops - counts, []
            order = np.lexsort((at, item, text))
            text, item, at = text[order], item[order], at[order]
            # Hits of one item in one text that lie within its length belong to one place.
            new = np.ones(len(at), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (at[1:] - at[:-1] > items.lengths[item[1:]])
            places = np.flatnonzero(new)
            found: dict[tuple[int, int], tuple[float, int, int]] = {}
            for a, b in zip(places, np.append(places[1:], len(at)), strict=True):
                t, i, size = text[a], item[a], int(items.lengths[item[a]])
                low, high = max(starts[t], at[a] - size), min(stops[t], at[b - 1] + size + SEED_WORDS)
                score, x, y = aligned(items.words_of(i), words[low:high])
                if score >= least and score > found.get((t, i), (0.0,))[0]:
                    found[t, i] = (score, low + x, low + y - 1)
            shift = np.cumsum([0, *(len((v.as_py() or "").encode()) for v in rows["text"])]) if found else None
            for (t, i), (score, x, y) in found.items():
                out.append((rows["doc_id"][int(t)].as_py(), items.ids[i], score, int(begins[x] - shift[t]), int(ends[y] - shift[t])))
            if out:
                columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()], strict=True)]
                yield pa.record_batch(columns, names=["doc_id", "item_id", "score", "first_byte", "end_byte"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = 0.4) -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) that it contains, with the best aligned passage.

    One row per pair with a score of at least ``least``: the alignment's score
    as a share of that of a verbatim copy. ``first_byte`` and ``end_byte``
    bound the passage in the document's UTF-8 text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total, found = docs.count(), []
    items = saved(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct(), "items")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = _items([r["item_id"] for r in rows], [r["text"] for r in rows])
        if not len(known.seeds):
            continue
        counted = docs.mapInArrow(partial(_document_counts, np.unique(known.seeds)), "seed long, documents long")
        held = counted.groupBy("seed").agg(F.sum("documents").alias("documents")).toPandas()
        in_documents = dict(zip(held["seed"].to_numpy(np.int64).view(np.uint64).tolist(), held["documents"].tolist(), strict=True))
        documents = np.array([in_documents.get(s, 0) for s in known.seeds.tolist()])
        most = np.array([np.quantile(documents[known.seed_items == i], 0.75) if n else 0 for i, n in enumerate(known.lengths)])
        rare = (documents > 0) & (documents <= np.maximum(max(3, COMMON_SHARE * total), 4 * most[known.seed_items]))
        known = Items(known.ids, known.words, known.starts, known.lengths, known.seeds[rare], known.seed_items[rare])
        if rare.any():
            found.append(docs.mapInArrow(partial(_matches, known, least), MATCHES))
    if not found:
        return docs.sparkSession.createDataFrame([], MATCHES)
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
