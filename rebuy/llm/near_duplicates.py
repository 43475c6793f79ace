"""Near-duplicate documents by HyperMinHash (Yu and Weber, 2017).

A document is the set of its distinct word runs (shingles). Its sketch splits
the hashed shingles over 256 buckets and stores of each bucket's smallest hash
the number of leading zeros (6 bits) and the 10 bits after the first one.
Documents that agree on one band of six registers become candidates, a
collision-corrected estimate from all registers drops most false ones, and the
full shingle sets decide.

Copies are grouped by a hash of the whole set before any of this, so a group
of equal documents costs one row. Inside a band bucket no pairs are listed:
members are compared with one pivot. Only members that are then still in
different components are compared with each other, in blocks and by what they
differ in from their pivot: of two edited copies that is little, and it gives
their exact similarity.

Defined results: texts that are null or have no words have an empty set and no
links; rows with a null ``doc_id`` are passed through without links; rows that
share a ``doc_id`` count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.components import connected_components
from rebuy.llm.tables import saved
from rebuy.llm.words import mix, runs, word_spans

REGISTERS = 256
BAND = 6
BANDS = REGISTERS // BAND
MANTISSA = 10
#: Members of a pivot that are compared at a time, and the shingles that they differ in.
BLOCK, BLOCK_SHINGLES = 256, 1 << 15
_EMPTY = np.uint16(0xFFFF)
_FLOOR = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)
#: Buckets that an empty bucket asks for a value, in this order, the same for every document.
_DONORS = np.random.default_rng(7).integers(0, REGISTERS, (24, REGISTERS))
#: One more hash function for each register that finds no value there, as in short texts.
_SALTS = np.random.default_rng(8).integers(1, 2**63, REGISTERS, dtype=np.uint64)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of sorted distinct 64-bit hashes, one row per set; a set may not be empty."""
    least = np.zeros((len(sets), REGISTERS), dtype=np.uint64)
    filled = np.zeros((len(sets), REGISTERS), dtype=bool)
    for i, s in enumerate(sets):
        at = np.searchsorted(s, _FLOOR)
        stop = np.append(at[1:], len(s))
        filled[i] = at < stop
        least[i] = s[np.minimum(at, len(s) - 1)]
    own = np.where(filled, _codes(least), _EMPTY)
    out = own.copy()
    for donors in _DONORS:
        if not (out == _EMPTY).any():
            return out
        out = np.where(out == _EMPTY, own[:, donors], out)
    for i in np.flatnonzero((out == _EMPTY).any(axis=1)):
        empty = np.flatnonzero(out[i] == _EMPTY)
        out[i, empty] = _codes(mix(sets[i][:, None] ^ _SALTS[empty]).min(axis=0))
    return out


def _codes(least: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after the first one, of hashes without their upper eight bits."""
    # A double's exponent counts the leading zeros and its fraction starts after the first one.
    bits = ((least << np.uint64(8)) | np.uint64(1)).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 64) - (bits >> np.uint64(52))
    fraction = (bits >> np.uint64(52 - MANTISSA)) & np.uint64(2**MANTISSA - 1)
    return ((np.minimum(zeros, np.uint64(62)) << np.uint64(MANTISSA)) | fraction).astype(np.uint16)


def estimated_jaccard(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Share of equal registers, less the equal ones expected by chance for sets of these sizes."""
    ratio = np.maximum(sizes_a, sizes_b) / np.minimum(sizes_a, sizes_b)
    chance = 0.169919487159739 * 4 * ratio / (1 + ratio) ** 2 / 2**MANTISSA
    return np.maximum((a == b).mean(axis=1) - chance, 0) / (1 - chance)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    hashes, _, _, counts = word_spans(texts)
    shingles, _, many = runs(hashes, counts, words)
    return [np.unique(s) for s in np.split(shingles, np.cumsum(many)[:-1])]


def _sketch(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            sets = shingle_sets(part["text"], words)
            full = [i for i, s in enumerate(sets) if len(s)]
            codes: list[bytes | None] = [None] * len(sets)
            for i, row in zip(full, registers([sets[i] for i in full]), strict=True):
                codes[i] = row.tobytes()
            keys = [int(mix(s).sum().view(np.int64)) if len(s) else None for s in sets]
            yield pa.record_batch(
                [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), pa.array(codes, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "registers"],
            )


def _slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)


def _likely(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose estimate lies less than five standard errors under the limit."""
    limit = percent / 100
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
        sizes = [batch[c].to_numpy().astype(np.float64) for c in ("size_a", "size_b")]
        filled = np.minimum(REGISTERS, np.minimum(*sizes)) * 0.6
        slack = 5 * np.sqrt(limit * (1 - limit) / filled)
        keep = estimated_jaccard(a, b, *sizes) >= limit - slack
        keep &= 100 * np.minimum(*sizes) >= percent * np.maximum(*sizes)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirmed(words: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets reach the limit."""
    for batch in batches:
        for part in _slices(batch):
            keep, last, known = [], None, None
            first = shingle_sets(part["text_a"], words)
            for a, text, pivot in zip(first, part["text_b"], part["b"].to_pylist(), strict=True):
                if last != pivot:
                    last, known = pivot, shingle_sets(pa.array([text.as_py()], pa.large_string()), words)[0]
                both = len(np.intersect1d(a, known, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(known) - both) > 0)
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents that are near duplicates."""
    side = lambda c: sketches.select(F.col("node").alias(c), F.col("registers").alias(f"registers_{c}"), F.col("n_shingles").alias(f"size_{c}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(partial(_likely, percent), "a long, b long")
    likely = saved(likely, "likely")
    text = lambda c: docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    paired = likely.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
    return saved(paired.mapInArrow(partial(_confirmed, words, percent), "a long, b long"), "confirmed")


def _tried(banded: DataFrame) -> DataFrame:
    """(node, pivot) for the buckets of every node that others share.

    The pivot of a bucket is the member that meets most nodes in all its
    buckets: of a group of edited copies the one closest to all.
    """
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    shared = saved(banded.join(crowded, "bucket").select("bucket", "node", "size"), "shared-buckets")
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    pivots = shared.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("pivot"))
    return saved(shared.join(pivots, "bucket").filter("node != pivot").select("node", "pivot").distinct(), "tried")


def _differences(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that only one of a document and its pivot has."""
    for batch in batches:
        for part in _slices(batch, 200):
            sets, last, known, out = shingle_sets(part["text"], words), None, None, []
            for own, text, pivot in zip(sets, part["pivot_text"], part["pivot"].to_pylist(), strict=True):
                if last != pivot:
                    last, known = pivot, shingle_sets(pa.array([text.as_py()], pa.large_string()), words)[0]
                out.append(np.setxor1d(own, known, assume_unique=True).view(np.int64))
            columns = [*(part[c] for c in ("pivot", "node", "component", "apart")), pa.array([len(s) for s in sets], pa.int64()), pa.array(out, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["pivot", "node", "component", "apart", "size", "difference"])


def _between(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents of two blocks with the same pivot that lie in different components."""
    for batch in batches:
        for sides in zip(batch["members"], batch["others"], strict=True):
            (a, part_a, size_a, many_a, held_a, row_a), (b, part_b, size_b, many_b, held_b, row_b) = map(_block, sides)
            common, overlap = np.intersect1d(held_a, held_b), np.zeros((len(a), len(b)), dtype=np.float32)
            for low in range(0, len(common), 4096):
                some = common[low : low + 4096]
                overlap += _marks(some, held_a, row_a, len(a)) @ _marks(some, held_b, row_b, len(b)).T
            total = size_a[:, None] + size_b
            both = (total - many_a[:, None] - many_b + 2 * overlap.astype(np.int64)) // 2
            i, j = np.nonzero((100 * both >= percent * (total - both)) & (part_a[:, None] != part_b))
            yield pa.record_batch([pa.array(np.maximum(a[i], b[j])), pa.array(np.minimum(a[i], b[j]))], names=["a", "b"])


def _block(members: pa.ListScalar) -> tuple[np.ndarray, ...]:
    rows = members.values
    node, component, size, difference = (rows.field(c) if not rows.offset else pc.struct_field(rows, c) for c in ("node", "component", "size", "difference"))
    many = pc.list_value_length(difference).to_numpy().astype(np.int64)
    return node.to_numpy(), component.to_numpy(), size.to_numpy(), many, difference.flatten().to_numpy(), np.repeat(np.arange(len(many)), many)


def _marks(shingles: np.ndarray, held: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    at = np.searchsorted(shingles, held).clip(0, len(shingles) - 1)
    hit = shingles[at] == held
    out = np.zeros((rows, len(shingles)), dtype=np.float32)
    out[row[hit], at[hit]] = 1
    return out


def _other_links(tried: DataFrame, components: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between documents with the same pivot that the links with pivots left in different components."""
    named = tried.join(components, "node", "left").select("pivot", "node", F.coalesce("component", "node").alias("component"))
    parts = named.groupBy("pivot", "component").agg(F.count("*").alias("n"))
    split = parts.groupBy("pivot").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    members = named.join(split, "pivot").select("pivot", "node", "component", (F.col("component") != F.col("main")).alias("apart"))
    texts = members.join(docs.select(F.col("doc_id").alias("node"), "text"), "node").join(docs.select(F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
    schema = "pivot long, node long, component long, apart boolean, size long, difference array<long>"
    differing = saved(texts.mapInArrow(partial(_differences, words), schema), "differences")

    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.size("difference")) / BLOCK_SHINGLES)).alias("blocks")
    placed = differing.join(differing.groupBy("pivot").agg(blocks), "pivot").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    packed = placed.groupBy("pivot", "apart", "block").agg(F.collect_list(F.struct("node", "component", "size", "difference")).alias("members"))
    packed = saved(packed, "blocks")
    pairs = packed.filter("apart").select("pivot", "members").join(packed.select("pivot", F.col("members").alias("others")), "pivot")
    return saved(pairs.select("members", "others").mapInArrow(partial(_between, percent), "a long, b long").distinct(), "other-links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, set_key, component_id.

    Documents are linked when 100 * common shingles >= ``percent`` * all
    shingles of the two; ``component_id`` is the smallest ``doc_id`` that
    links reach. Two documents at exactly 0.8 miss every band with a
    probability under 1 in 100,000, more similar ones far less often.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_key long, registers binary"
    sketches = saved(docs.mapInArrow(partial(_sketch, words), schema), "sketches")
    sets = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    sets = saved(sets, "sets")
    nodes = sketches.join(sets.filter("node IS NOT NULL"), "set_key").filter("doc_id = node").select("node", "n_shingles", "registers")

    # Sets of up to three shingles reach no limit above 3/4 unless they are equal.
    small = max(1, -(-percent // (100 - percent))) if percent < 100 else 2**31
    bucket = F.expr(f"explode(transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(registers, i * {2 * BAND} + 1, {2 * BAND}))))")
    banded = nodes.filter(F.col("n_shingles") >= small).select("node", bucket.alias("bucket"))
    tried = _tried(banded)
    links = _links(tried.select(F.col("node").alias("a"), F.col("pivot").alias("b")), nodes, docs, words, percent)
    components = connected_components(links)
    more = _other_links(tried, components, docs, words, percent)
    if not more.isEmpty():
        components = connected_components(links.union(more))

    named = sets.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return (
        sketches.drop("registers")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", "set_key", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest ``doc_id``.

    Repeated rows with the same id and text leave one row. Documents without
    words are no duplicates of each other, and rows with a null id all stay.
    """
    groups = near_duplicates(docs, words, percent).filter("doc_id IS NOT NULL")
    seen = groups.groupBy("doc_id").agg(F.max(F.col("component_id") != F.col("doc_id")).alias("gone"), F.count("*").alias("n"))
    seen = saved(seen.filter("gone OR n > 1"), "repeated-documents")
    kept = docs.join(seen.select("doc_id"), "doc_id", "left_anti")
    repeated = seen.filter("NOT gone").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
