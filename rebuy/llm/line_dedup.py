"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared without case and ASCII punctuation. Equal ones share a key.
Near ones are found by SimHash: the words of a line are dealt into blocks by their
own hash, and each block has a SimHash of its words. An edited word touches one or
two blocks, so of near lines some block stays alike (the pigeonhole principle),
and lines meet where a block is equal. The longer the line, the more blocks, each
of about WORDS words. Of the lines that meet, those whose whole SimHashes are close
are candidates, and an edit distance of at most a tenth of the longer line
confirms them. Of each connected group the occurrence in the first document (by
``doc_id``) stays.

Lines that meet on a block are not all compared with each other: the first becomes
a leader and takes in those that hardly differ from it, the next one left over is a
leader too, and so on, and every leader is compared with all lines there. This is
done before the shuffle too, so of thousands of variants of a line few are moved.

Defined results: lines without letters or digits always stay; a null text stays
null; a document that loses all its lines becomes an empty text; rows with equal
id and text count as one document and get the same result; rows with a null
``doc_id`` come last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.components import connected_components
from rebuy.llm.tables import saved
from rebuy.llm.words import LETTERS, mix, word_spans

#: Edits of near lines as a share of the longer one.
EDITED_SHARE = 0.1
#: Words in a block, about, and the fewest that are compared without those of the next block.
WORDS = 8
FEWEST = 3
#: Bits in which the SimHashes of near lines may differ. A tenth of the words changed makes 9 differ on average.
MOST_BITS = 14
#: Bits in which a line may differ from a leader that takes it in.
SURE_BITS = 6
#: Edit distances that are worked on at a time, and the fewest pairs of lines for which that is worth it.
CELLS, TOGETHER = 1 << 15, 5
_BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_COUNTERS = np.uint64(0x0001000100010001)
_PLACE = "document long, rank long, number long, key long"
_MET = "bucket long, key long, near long, leader long"


def _majorities(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SimHash of each run of hashed words: every bit as most of the words have it."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    total = np.diff(np.append(starts, len(words)))
    if total.max() < 65_536:
        # Each sum holds four counters: those of the bits i, i + 16, i + 32 and i + 48.
        ones = np.stack([np.add.reduceat((words >> np.uint64(i)) & _COUNTERS, starts) for i in range(16)], axis=1).view(np.uint16).astype(np.int32)
    else:
        bits = [i + j for i in range(16) for j in (0, 16, 32, 48)]
        ones = np.stack([np.add.reduceat((words >> np.uint64(i)) & np.uint64(1), starts) for i in bits], axis=1).astype(np.int64)
    return np.packbits(2 * ones > total[:, None], axis=1).view(np.uint64).ravel()


def _keys(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash of the words of every line in their order."""
    keys, full = np.zeros(len(counts), dtype=np.uint64), np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[full]
    if len(full):
        place = (np.arange(len(words)) - np.repeat(starts, counts[full])).astype(np.uint64)
        keys[full] = np.add.reduceat(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), starts)
    return keys


def _blocks(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The line and the hash of every block of lines with so many words each.

    The number of blocks is a power of two. Lines about as long as where it changes
    have blocks of both kinds, so that they meet shorter and longer ones.
    """
    blocks = [np.maximum(2, np.round(np.log2(np.maximum(counts * f, 1) / WORDS))).astype(np.int64) for f in (0.92, 1.08)]
    line = np.repeat(np.arange(len(counts)), counts)
    dealt = mix(words)
    lines, hashes = [], []
    for use, power in ((np.ones(len(counts), dtype=bool), blocks[0]), (blocks[0] != blocks[1], blocks[1])):
        at = np.flatnonzero(use[line])
        block = (dealt[at] & ((np.uint64(1) << power[line[at]].astype(np.uint64)) - np.uint64(1))).astype(np.int64)
        # A word counts once, or common words would decide the hash. Blocks of a line lie together, and equal words of a block.
        block += line[at] << power.max(initial=0)
        code = block.astype(np.uint64) << np.uint64(24) | words[at] >> np.uint64(40)
        order = np.argsort(code)
        order = order[np.append(True, np.diff(code[order]) != 0)[: len(at)]]
        at, block = at[order], block[order]
        new = np.append(True, np.diff(block) != 0)[: len(at)]
        starts = np.flatnonzero(new)
        of, value = line[at[starts]], _majorities(words[at], starts)
        size = np.diff(np.append(starts, len(at)))
        # The block after this one; after the last of a line comes its first.
        following = np.arange(1, len(of) + 1)
        if len(of):
            first = np.flatnonzero(np.append(True, np.diff(of) != 0))
            following[np.append(first[1:], len(of)) - 1] = first
            value = np.where(size < FEWEST, mix(value) + value[following], value)
        lines.append(of)
        hashes.append(mix(value + power[of].astype(np.uint64)))
    return np.concatenate(lines), np.concatenate(hashes)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of the texts, and how many each has."""
    split = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), "\n")
    return split.flatten(), pc.list_value_length(split).to_numpy()


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key and place of every line that has words."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            lines, many = _split(rows["text"])
            words, _, _, counts = word_spans(lines, LETTERS)
            number = np.arange(len(lines)) - np.repeat(np.cumsum(many) - many, many)
            at = pa.array(np.repeat(np.arange(len(rows)), many))
            columns = [rows["document"].take(at), rows["rank"].take(at), pa.array(number), pa.array(_keys(words, counts).view(np.int64))]
            yield pa.record_batch(columns, names=["document", "rank", "number", "key"]).filter(pa.array(counts > 0))


def _led(bucket: np.ndarray, key: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (line, leader) of close lines by row, and whether each row is a leader. Rows are sorted by bucket."""
    free, same = np.zeros(len(bucket), dtype=bool), bucket[1:] == bucket[:-1]
    free[1:] |= same
    free[:-1] |= same
    leads, rows = ~free, np.flatnonzero(free)
    lines, leaders = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    while len(rows):
        # The first free row of each bucket leads, and all rows of the bucket are compared with it.
        group = np.cumsum(np.append(0, bucket[rows[1:]] != bucket[rows[:-1]]))
        waiting = np.flatnonzero(free[rows])
        groups, first = np.unique(group[waiting], return_index=True)
        leader = np.zeros(group[-1] + 1, dtype=np.int64)
        leader[groups] = rows[waiting[first]]
        mine = leader[group]
        leads[mine] = True
        apart = np.bitwise_count(near[rows] ^ near[mine])
        free[rows[apart <= SURE_BITS]] = False
        pair = (apart <= MOST_BITS) & (key[rows] != key[mine])
        lines.append(rows[pair])
        leaders.append(mine[pair])
        # A bucket without a free row is done.
        rows = rows[np.bincount(group, weights=free[rows])[group] > 0]
    return np.concatenate(lines), np.concatenate(leaders), leads


def _pairs(key: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Candidates as rows of their own: ``key`` and its ``leader``."""
    both = np.unique(np.stack([key[a], key[b]]).view(np.int64), axis=1)
    return pa.record_batch([pa.array(c) for c in (both[0], both[0], np.zeros_like(both[0]), both[1])], names=["bucket", "key", "near", "leader"])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaders of each block among the lines of a batch, with key and SimHash, and the candidates found already."""
    for batch in batches:
        parts = []
        for start in range(0, batch.num_rows, 500):
            lines, _ = _split(batch["text"].slice(start, 500))
            words, _, _, counts = word_spans(lines, LETTERS)
            keys = _keys(words, counts)
            once = np.zeros(len(keys), dtype=bool)
            once[np.unique(keys, return_index=True)[1]] = True
            once &= counts > 0
            words, counts, keys = words[np.repeat(once, counts)], counts[once], keys[once]
            near = _majorities(words, np.cumsum(counts) - counts)
            line, bucket = _blocks(words, counts)
            parts.append((bucket, keys[line], near[line]))
        if parts:
            bucket, key, near = (np.concatenate(c) for c in zip(*parts, strict=True))
            order = np.argsort(bucket)
            bucket, key, near = bucket[order], key[order], near[order]
            a, b, leads = _led(bucket, key, near)
            yield _pairs(key, a, b)
            yield pa.record_batch([*[pa.array(c[leads].view(np.int64)) for c in (bucket, key, near)], pa.nulls(int(leads.sum()), pa.int64())], names=["bucket", "key", "near", "leader"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates (a, b) among rows sorted by bucket. The leaders of the last bucket of a batch go before the next batch."""
    carried = [np.zeros(0, dtype=np.uint64)] * 3
    for batch in batches:
        found = batch.filter(pc.is_valid(batch["leader"]))
        yield found.select(["key", "leader"]).rename_columns(["a", "b"])
        rows = batch.filter(pc.is_null(batch["leader"]))
        bucket, key, near = (np.concatenate([c, rows[n].to_numpy().view(np.uint64)]) for c, n in zip(carried, ("bucket", "key", "near"), strict=True))
        a, b, leads = _led(bucket, key, near)
        yield _pairs(key, a, b).select(["key", "leader"]).rename_columns(["a", "b"])
        last = leads & (bucket == bucket[-1:])
        carried = [bucket[last], key[last], near[last]]


def _replaced_letters(a: str, b: str, most: int) -> int:
    """Letters to replace, add or drop if whole words are edited where the lines differ: never fewer edits than needed.

    Stops beyond ``most``.
    """
    x, y, i, j, letters = a.split(" "), b.split(" "), 0, 0, 0
    while letters <= most and (i < len(x) or j < len(y)):
        if i < len(x) and j < len(y) and x[i] == y[j]:
            i, j = i + 1, j + 1
            continue
        # Go on at the nearest place where two words agree again, or at the end.
        ahead = ((k, d - k) for d in range(1, 2 * WORDS) for k in range(d + 1))
        k, m = next(((k, m) for k, m in ahead if x[i + k : i + k + 2] == y[j + m : j + m + 2]), (len(x) - i, len(y) - j))
        letters += max(sum(map(len, x[i : i + k])) + k, sum(map(len, y[j : j + m])) + m) - (k > 0 and m > 0)
        i, j = i + k, j + m
    return letters


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` edits of a character turn ``a`` into ``b``."""
    return bool(all_within_edits([a], [b], [most])[0])


def all_within_edits(a: list[str], b: list[str], most: list[int]) -> np.ndarray:
    """For each pair of lines, whether at most so many edits of a character turn one into the other."""
    near, undecided = np.zeros(len(a), dtype=bool), []
    for i, (x, y, k) in enumerate(zip(a, b, most, strict=True)):
        if abs(len(x) - len(y)) <= k:
            near[i] = _replaced_letters(x, y, k) <= k
            if not near[i]:
                undecided.append((max(len(x), len(y)), k, i))
    # Lines about as long are compared together, the longest first.
    undecided.sort(reverse=True)
    start = 0
    while start < len(undecided):
        longest, widest, _ = undecided[start]
        stop = start + 1
        while stop < len(undecided) and undecided[stop][0] >= 0.8 * longest and (stop - start) * (widest + 1) < CELLS:
            widest = max(widest, undecided[stop][1])
            stop += 1
        some = [i for _, _, i in undecided[start:stop]]
        near[some] = _few_edits([a[i] for i in some], [b[i] for i in some], np.array([most[i] for i in some]))
        start = stop
    return near


def _few_edits(a: list[str], b: list[str], most: np.ndarray) -> np.ndarray:
    """As ``all_within_edits``, for lines about as long whose lengths differ by no more than ``most``.

    Fills the distance table of all pairs at once, only where distances can be small
    enough: ``width`` diagonals on either side of the main one. Cells with an equal sum
    of row and column do not depend on each other. They lie on every other diagonal, so
    the even and the odd diagonals take turns, and each keeps its last distance.
    """
    coded = [[line.encode("utf-16-le") for line in side] for side in (a, b)]
    sizes = np.array([[len(line) // 2 for line in side] for side in coded])
    if len(a) < TOGETHER or most.max() > 30_000 or (sizes != [[len(line) for line in side] for side in (a, b)]).any():
        return np.array([count_edits(x, y) <= k for x, y, k in zip(a, b, most, strict=True)])
    width = int(most.max()) // 2 * 2 + 2
    steps = -(-int(sizes.sum(axis=0).max()) // 2) * 2
    # Equal letters after the ends keep the distance, so that all pairs take the same steps.
    letters = np.zeros((2, len(a), steps // 2 + 2 * width + 2), dtype=np.uint16)
    for side, lines in zip(letters, coded, strict=True):
        for row, line in zip(side, lines, strict=True):
            row[width : width + len(line) // 2] = np.frombuffer(line, dtype="<u2")
    down, back = np.ascontiguousarray(letters[0].T), np.ascontiguousarray(letters[1].T[::-1])
    even, odd = (np.repeat(np.abs(np.arange(-w, w + 1, 2)).astype(np.uint16)[:, None], len(a), axis=1) for w in (width, width + 1))
    odd[[0, -1]] = 60_000
    one, edits, around = np.ones_like(even), np.empty_like(even), np.empty_like(even)
    for step in range(1, steps + 1):
        own, before, after, lowest = (odd[1:-1], even[:-1], even[1:], 1 - width) if step % 2 else (even, odd[:-1], odd[1:], -width)
        n, i, j = len(own), (step + lowest) // 2 + width - 1, len(back) - (step - lowest) // 2 - width
        np.bitwise_xor(down[i : i + n], back[j : j + n], out=edits[:n])
        np.minimum(edits[:n], one[:n], out=edits[:n])
        np.add(own, edits[:n], out=own)
        np.minimum(before, after, out=around[:n])
        np.add(around[:n], one[:n], out=around[:n])
        np.minimum(own, around[:n], out=own)
    ends = sizes[0] - sizes[1] + width
    pair = np.arange(len(a))
    return np.where(ends % 2, odd[(ends + 1) // 2, pair], even[ends // 2, pair]) <= most


def count_edits(a: str, b: str) -> int:
    """Edits of a character that turn ``a`` into ``b``.

    Myers' bit-parallel method: one column of the distance table as the bits of an integer, for each letter of ``b``.
    """
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    full, last, edits = (1 << len(a)) - 1, 1 << len(a) >> 1, len(a)
    up, down = full, 0
    for letter in b:
        same = places.get(letter, 0)
        level = (((same & up) + up) ^ up) | same | down
        more, fewer = down | (full & ~(level | up)), up & level
        edits += bool(more & last) - bool(fewer & last)
        more, fewer = (more << 1 | 1) & full, fewer << 1 & full
        up, down = fewer | (full & ~(same | down | more)), more & (same | down)
    return edits if a else len(b)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch["line_a"].to_pylist(), batch["line_b"].to_pylist()
        most = [int(EDITED_SHARE * max(len(x), len(y))) for x, y in zip(a, b, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(all_within_edits(a, b, most)))


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each text as they are compared: lower case, their words joined by one space."""
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
            lines = text.as_py().split("\n")
            plain = [_BETWEEN.sub(" ", lines[w["number"]].lower()).strip() for w in wanted.as_py()]
            yield pa.record_batch([pa.array([w["key"] for w in wanted.as_py()], pa.int64()), pa.array(plain, pa.string())], names=["key", "line"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, gone in zip(batch["text"].to_pylist(), batch["gone"].to_pylist(), strict=True):
            if text is not None and gone:
                drop = set(gone)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)
            texts.append(text)
        removed = pc.fill_null(pc.list_value_length(batch["gone"]), 0).cast(pa.int64())
        yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string()), removed], names=["doc_id", "text", "removed_lines"])


def _candidates(docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys of lines that share a block and have close SimHashes."""
    placed = docs.select("text").mapInArrow(_placed, _MET).repartition("bucket").sortWithinPartitions("bucket")
    pairs = placed.mapInArrow(_meet, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _confirmed(pairs: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of keys whose lines are near. Only texts with lines of a pair are read again."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    places = lines.join(wanted, "key").groupBy("key").agg(F.min(F.struct("document", "number")).alias("at"))
    places = places.groupBy("at.document").agg(F.collect_list(F.struct(F.col("at.number").alias("number"), "key")).alias("wanted"))
    places = saved(places, "line-places")
    spelled = docs.join(places, "document").select("text", "wanted").mapInArrow(_wanted_lines, "key long, line string")
    spelled = saved(spelled.dropDuplicates(["key"]), "line-texts")
    side = lambda c: spelled.select(F.col("key").alias(c), F.col("line").alias(f"line_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "line_a", "line_b")
    # Few bytes but much work: keep the pairs in as many tasks as a shuffle has.
    both = both.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return saved(both.mapInArrow(_near, "a long, b long"), "line-links")


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """doc_id and ``text`` without repeated lines, and the number of removed_lines, for every row of ``docs`` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("document", F.xxhash64("doc_id", "text"))
    ranked = docs.select("document", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("rank"), "text")
    lines = saved(ranked.mapInArrow(_lines, _PLACE), "lines")
    links = _confirmed(saved(_candidates(docs), "line-pairs"), lines, docs)
    groups = connected_components(links).withColumnRenamed("node", "key")

    # Lines of a group share the first place that any of them has.
    place = F.struct("rank", "document", "number")
    distinct = lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    grouped = distinct.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("stays"), F.sum("n").alias("all")).filter("all > 1")
    repeated = grouped.join(firsts, "component").select("key", "stays")
    gone = lines.select("key", place.alias("place")).join(repeated, "key").filter("place != stays")
    gone = gone.select("place.document", "place.number").distinct().groupBy("document").agg(F.collect_list("number").alias("gone"))
    gone = saved(gone, "repeated-lines")
    return docs.join(gone, "document", "left").select("doc_id", "text", "gone").mapInArrow(_without, "doc_id long, text string, removed_lines long")
