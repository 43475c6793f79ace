"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the terms whose presence goes with the labels,
and one more term for all other words. The examples most similar by cosine vote
with weights that fall with distance, and a logistic curve fitted on left-out
examples turns the vote into a probability.

Search is exact. Equal examples are merged, and the rest lie in blocks that know
the largest weight of each term: a block is only scored for the texts whose
bound exceeds what their current neighbours reach.

The index is fitted on a bounded sample of labelled rows (``per_label``);
scores cover whole texts.

Defined results: null and empty texts score as texts without any term of the
vocabulary; without labelled rows every score is 0.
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
from rebuy.llm.words import LETTERS, word_spans

NEIGHBOURS = 15
BLOCK = 128
#: How fast a vote falls with distance: at a cosine of 0.9 it is worth a third of one at 1.
FALL = 11.0
#: Tasks that the examples, whose number is bounded, are spread over.
SAMPLE_PARTS = 16
#: Weight of the term for all words outside the vocabulary.
BACKGROUND = 0.5


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, counts = word_spans(texts, LETTERS)
    return hashes.view(np.int64), counts


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that hold a term, by batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            terms, counts = _terms(rows["text"])
            parts = [np.unique(t) for t in np.split(terms, np.cumsum(counts)[:-1])]
            toxic = np.repeat(rows["toxic"].to_numpy(zero_copy_only=False), [len(p) for p in parts])
            term, at = np.unique(np.concatenate(parts), return_inverse=True)
            positive = np.bincount(at, weights=toxic, minlength=len(term)).astype(np.int64)
            yield pa.record_batch([pa.array(term), pa.array(positive), pa.array(np.bincount(at, minlength=len(term)))], names=["term", "positive", "texts"])


@dataclass(frozen=True)
class ToxicityIndex:
    """Examples by block, with the vocabulary and the curve from votes to probabilities."""

    terms: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray
    positive: np.ndarray
    weight: np.ndarray
    examples: np.ndarray
    curve: tuple[float, float]

    def vectorized(self, texts: pa.Array) -> np.ndarray:
        """Unit TF-IDF vectors; the last component stands for all other words."""
        return vectorized(texts, self.terms, self.idf)

    def neighbours(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and numbers of the nearest examples of each query, nearest first."""
        k = min(NEIGHBOURS, len(self.vectors))
        near, who = np.full((len(queries), k), -1.0, dtype=np.float32), np.zeros((len(queries), k), dtype=np.int64)
        starts = np.arange(0, len(self.vectors), BLOCK)
        bounds = queries @ np.maximum.reduceat(self.vectors, starts, axis=0).T
        for block in np.argsort(-bounds.mean(axis=0)):
            rows = np.flatnonzero(bounds[:, block] > near[:, -1])
            if len(rows):
                low = starts[block]
                cosines = queries[rows] @ self.vectors[low : low + BLOCK].T
                all_near = np.concatenate([near[rows], cosines], axis=1)
                all_who = np.concatenate([who[rows], np.broadcast_to(np.arange(low, low + cosines.shape[1]), cosines.shape)], axis=1)
                best = np.argsort(-all_near, axis=1, kind="stable")[:, :k]
                near[rows], who[rows] = np.take_along_axis(all_near, best, axis=1), np.take_along_axis(all_who, best, axis=1)
        return near, who

    def votes(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weighted share of toxic neighbours, and the neighbours."""
        near, who = self.neighbours(queries)
        weight = np.exp(FALL * (near - 1)) * self.weight[who]
        return (weight * self.positive[who]).sum(axis=1) / weight.sum(axis=1), who

    def scores(self, votes: np.ndarray) -> np.ndarray:
        slope, level = self.curve
        return 1 / (1 + np.exp(-(slope * _logit(votes) + level)))


def vectorized(texts: pa.Array, terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    found, counts = _terms(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.searchsorted(terms, found).clip(0, max(0, len(terms) - 1))
    known = terms[at] == found if len(terms) else np.zeros(len(found), dtype=bool)
    width = len(terms) + 1
    out = np.bincount(text[known] * width + at[known], minlength=len(texts) * width).reshape(len(texts), width).astype(np.float32)
    out[:, -1] = counts - out.sum(axis=1) + 1
    out = np.log1p(out) * np.append(idf, BACKGROUND).astype(np.float32)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _logit(votes: np.ndarray) -> np.ndarray:
    votes = votes.clip(0.01, 0.99)
    return np.log(votes / (1 - votes))


def _fitted_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve, by Newton's method with a small penalty."""
    x, beta = np.stack([_logit(votes), np.ones(len(votes))], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ beta)))
        gradient = x.T @ (labels - p) - 0.1 * (beta - [1, 0])
        beta = beta + np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), gradient)
    return float(max(beta[0], 0.05)), float(beta[1])


def _indexed(vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray, terms: np.ndarray, idf: np.ndarray, curve: tuple[float, float]) -> ToxicityIndex:
    """Merge equal examples and lay similar ones side by side."""
    distinct, first, at, n = np.unique(vectors.round(3), axis=0, return_index=True, return_inverse=True, return_counts=True)
    at = at.ravel()
    share = np.bincount(at, weights=labels, minlength=len(distinct)) / n
    order = np.lexsort((distinct[:, -1], distinct[:, :-1].argmax(axis=1) if len(terms) else first))
    return ToxicityIndex(terms, idf, vectors[first][order], share[order], np.minimum(n, NEIGHBOURS)[order].astype(np.float64), ids[first][order], curve)


def _example(terms: np.ndarray, idf: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            vectors = vectorized(rows["text"], terms, idf).astype(np.float16)
            yield pa.record_batch([rows["doc_id"], rows["toxic"], pa.array([v.tobytes() for v in vectors])], names=["doc_id", "toxic", "vector"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 6000, max_terms: int = 500) -> ToxicityIndex | None:
    """Index about ``per_label`` documents (doc_id, text) of each of the ``labels`` (doc_id, toxic); None without any.

    The sample is drawn from the labels by a hash of ``doc_id``, so its ids are few
    enough to send to all tasks, and only the texts of the sample are moved.
    """
    labels = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("toxic") > 0).cast("double").alias("toxic"))
    sizes = labels.groupBy("toxic").agg(F.count("*").alias("_n"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) * F.col("_n") < per_label * 1_000_003
    chosen = labels.join(F.broadcast(sizes), "toxic").filter(drawn).select("doc_id", "toxic")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sample = saved(texts.join(F.broadcast(chosen), "doc_id").repartition(SAMPLE_PARTS, "doc_id").select("doc_id", "text", "toxic"), "examples")
    counted = sample.groupBy("toxic").count().collect()
    total, positive = sum(r["count"] for r in counted), sum(r["count"] for r in counted if r["toxic"])
    if not total:
        return None
    by_term = sample.mapInArrow(_presence, "term long, positive long, texts long").groupBy("term").agg(F.sum("positive").alias("a"), F.sum("texts").alias("n"))
    # Chi-squared of a term's presence against the label; terms of either side count.
    expected = F.col("n") * positive / total
    spread = expected * (1 - F.lit(positive / total)) * (1 - F.col("n") / (total + 1))
    chi2 = (F.col("a") - expected) ** 2 / F.greatest(spread, F.lit(1e-9))
    chosen = by_term.filter("n >= 3").withColumn("chi2", chi2).filter("chi2 > 20").orderBy(F.desc("chi2"), "term").limit(max_terms).select("term", "n").toPandas().sort_values("term")
    terms, idf = chosen["term"].to_numpy(np.int64), np.log((1 + total) / (1 + chosen["n"].to_numpy(np.float64)))
    rows = sample.mapInArrow(partial(_example, terms, idf), "doc_id long, toxic double, vector binary").toPandas().sort_values(["doc_id", "vector"])
    vectors = np.frombuffer(b"".join(rows["vector"]), dtype=np.float16).reshape(len(rows), -1).astype(np.float32)
    labels, ids = rows["toxic"].to_numpy(), rows["doc_id"].to_numpy()
    left_out = np.arange(len(rows)) % 4 == 0
    curve = (1.0, 0.0)
    if 0 < labels[~left_out].sum() and len(set(labels[left_out])) == 2:
        part = _indexed(vectors[~left_out], labels[~left_out], ids[~left_out], terms, idf, curve)
        curve = _fitted_curve(part.votes(vectors[left_out])[0], labels[left_out])
    return _indexed(vectors, labels, ids, terms, idf, curve)


def _score(index: ToxicityIndex | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            if index is None:
                scores, evidence = np.zeros(len(rows)), [[]] * len(rows)
            else:
                distinct, at = np.unique(index.vectorized(rows["text"]), axis=0, return_inverse=True)
                votes, who = index.votes(distinct)
                scores, evidence = index.scores(votes)[at.ravel()], list(index.examples[who[:, :3]][at.ravel()])
            yield pa.record_batch([rows["doc_id"], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])


def score_toxicity(docs: DataFrame, index: ToxicityIndex | None) -> DataFrame:
    """doc_id of every row of ``docs`` (doc_id, text) with the probability ``score`` and the ids of the nearest examples."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(partial(_score, index), "doc_id long, score double, evidence array<long>")
