"""Language identification by the nearest centroid.

A text is a TF-IDF vector of its letter trigrams (hashed bytes, A-Z
lower-cased, other ASCII characters taken as spaces), scaled to length 1. Each
language has several centroids from clustering its examples; the closest one by
cosine names the language. A text that is farther from every centroid than
examples of its length ever are is rejected.

The classifier is fitted on a bounded sample of labelled rows
(``per_language``); predictions cover whole texts.

Defined results: a text that is null or has no letters is ``und`` with score 0
and rejected; without any labelled row every text is.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.tables import saved
from rebuy.llm.words import text_bytes

FEATURES = 4096
UNKNOWN = "und"
PIECE = 1 << 18
#: Tasks that the examples, whose number is bounded, are spread over.
SAMPLE_PARTS = 16
#: Sharpness of the confidence: a lead of 0.1 in cosine over one other language gives 0.88.
SHARPNESS = 20.0
_SPELLED = np.arange(256, dtype=np.uint32)
_SPELLED[:128] = 32
_SPELLED[97:123] = _SPELLED[65:91] = np.arange(97, 123)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed trigrams, one row per text."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for low in range(0, len(data), PIECE):
        letters = _SPELLED[data[low : low + PIECE + 2]]
        first = np.searchsorted(offsets, low, side="right") - 1
        text = np.searchsorted(offsets, low + PIECE + 2, side="left")
        inner = offsets[first : text + 1].clip(low, low + len(letters)) - low
        row = np.repeat(np.arange(len(inner) - 1), np.diff(inner))
        code = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        use = (row[:-2] == row[2:]) & (code != 0x202020)
        bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts = np.bincount(row[:-2][use] * FEATURES + bucket[use], minlength=(len(inner) - 1) * FEATURES)
        out[first : first + len(inner) - 1] += counts.reshape(-1, FEATURES)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids by language, inverse document frequencies, and the least cosine to accept by log2 of the text's trigrams."""

    languages: list[str]
    of_centroid: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def cosines(self, counts: np.ndarray) -> np.ndarray:
        """Cosine of each text with the closest centroid of each language."""
        near = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
        return np.stack([near[:, self.of_centroid == i].max(axis=1) for i in range(len(self.languages))], axis=1)


def _size_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(np.int64).clip(0, 15)


def _clustered(x: np.ndarray, k: int) -> np.ndarray:
    """Centroids of ``x`` by spherical k-means from evenly chosen starts, without those of stray examples."""
    centroids = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(10):
        own = (x @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([x[own == i].mean(axis=0) if (own == i).any() else centroids[i] for i in range(len(centroids))]))
    sizes = np.bincount((x @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[sizes >= sizes.max() / 5]


def _unpacked(counts: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, counts.to_pylist())), dtype=np.uint16).reshape(-1, FEATURES)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of each text that has any, and of a short piece of it for the limits of short texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            rows = batch.slice(start, 64)
            texts = [t or "" for t in rows["text"].to_pylist()]
            pieces = [t[len(t) // 3 :][: 4 << (i % 9)] for i, t in enumerate(texts)]
            for short, part in ((False, texts), (True, pieces)):
                counts = trigram_counts(pa.array(part, pa.large_string())).clip(0, 65535).astype(np.uint16)
                packed = pa.array([zlib.compress(c.tobytes(), 1) for c in counts])
                yield pa.record_batch([rows["lang"], pa.array([short] * len(part)), packed], names=["lang", "short", "counts"]).filter(pa.array(counts.any(axis=1)))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many examples of the partition there are, and how many hold each trigram."""
    total, texts = 0, np.zeros(FEATURES, dtype=np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            counts = _unpacked(batch["counts"].slice(start, 256))
            total, texts = total + len(counts), texts + (counts > 0).sum(axis=0)
    yield pa.record_batch([pa.array([total]), pa.array([texts.tobytes()])], names=["total", "texts"])


def _centroids(idf: np.ndarray, clusters: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds the centroids of one language."""

    def cluster(rows: pa.Table) -> pa.Table:
        counts = _unpacked(rows.sort_by("counts")["counts"]).astype(np.float32)
        found = _clustered(_unit(np.log1p(counts) * idf), clusters).astype(np.float32)
        return pa.table({"lang": rows["lang"].slice(0, 1).to_pylist() * len(found), "number": np.arange(len(found)), "centroid": [c.tobytes() for c in found]})

    return cluster


def _closest(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size class of every example and its cosine with the closest centroid."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            counts = _unpacked(batch["counts"].slice(start, 256))
            yield pa.record_batch([pa.array(_size_class(counts)), pa.array(model.cosines(counts).max(axis=1).astype(np.float64))], names=["size", "cosine"])


def fit_languages(docs: DataFrame, per_language: int = 1000, clusters: int = 3) -> LanguageModel | None:
    """Fit on about ``per_language`` rows (text, lang) of each language, chosen by a hash of the text; None without any.

    Examples stay on the executors: the driver gets only the model's own parts.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("_n"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) * F.col("_n") < per_language * 1_000_003
    # One row per language, of which the model has several centroids anyway.
    sample = labelled.select("text", "lang").join(F.broadcast(sizes), "lang").filter(drawn).select("text", "lang")
    examples = saved(sample.repartition(SAMPLE_PARTS, "text").mapInArrow(_examples, "lang string, short boolean, counts binary"), "language-examples")
    whole = examples.filter("NOT short")
    parts = whole.mapInArrow(_frequencies, "total long, texts binary").collect()
    total = sum(r["total"] for r in parts)
    if not total:
        return None
    idf = np.log((1 + total) / (1 + sum(np.frombuffer(r["texts"], dtype=np.int64) for r in parts))).astype(np.float32) + np.float32(0.1)
    rows = whole.select("lang", "counts").groupBy("lang").applyInArrow(_centroids(idf, clusters), "lang string, number long, centroid binary").collect()
    rows = sorted(rows, key=lambda r: (r["lang"], r["number"]))
    languages = sorted({r["lang"] for r in rows})
    of_centroid = np.array([languages.index(r["lang"]) for r in rows])
    model = LanguageModel(languages, of_centroid, np.stack([np.frombuffer(r["centroid"], dtype=np.float32) for r in rows]), idf, np.zeros(16, np.float32))
    near = examples.select("counts").mapInArrow(partial(_closest, model), "size long, cosine double").groupBy("size").agg(F.min("cosine").alias("cosine"))
    seen = np.full(16, np.inf)
    for row in near.collect():
        seen[row["size"]] = row["cosine"]
    # Longer texts come closer to their centroid, so a size never asks for more than the next larger one shows.
    least = np.minimum.accumulate(seen[::-1])[::-1] / 2
    return replace(model, least=np.where(np.isfinite(least), least, 0).astype(np.float32))


def _predict(model: LanguageModel | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            rows = batch.slice(start, 64)
            counts = trigram_counts(rows["text"])
            if model is None:
                names, score, rejected = [UNKNOWN] * len(rows), np.zeros(len(rows)), np.ones(len(rows), dtype=bool)
            else:
                cosines = model.cosines(counts)
                best = cosines.argmax(axis=1)
                shares = np.exp(SHARPNESS * (cosines - cosines.max(axis=1, keepdims=True)))
                score = 1 / shares.sum(axis=1)
                names = [model.languages[i] for i in best]
                rejected = cosines.max(axis=1) < model.least[_size_class(counts)]
                lettered = pc.match_substring_regex(rows["text"], r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                for i in np.flatnonzero(~lettered):
                    names[i], score[i], rejected[i] = UNKNOWN, 0.0, True
            columns = [rows[c] for c in rows.schema.names if c != "text"]
            yield pa.record_batch(
                [*columns, pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(rejected)],
                names=[c for c in rows.schema.names if c != "text"] + ["lang_pred", "score", "rejected"],
            )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id of every row of ``docs`` (doc_id, text) with lang_pred, score (0 to 1) and rejected."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_predict, model), "doc_id long, lang_pred string, score double, rejected boolean"
    )


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text falls in ``fold``. False for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
