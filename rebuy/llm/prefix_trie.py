"""The prefix trie of all conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns. The trie is a burst trie: nodes
that more than ``capacity`` conversations pass through are its heads, and the
suffixes below them lie in containers, one for each next turn. A container is
sorted deepest turns first and swept into nodes by one task, which holds one
level of it at a time; so neither long conversations nor large groups of copies
are ever gathered. Heads, which are few, add up their subtrees in joins whose
number grows with the logarithm of their depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.tables import saved

#: Ids whose decimal text is joined by one task before the final hash reads the pieces.
_IDS = 1 << 16
_ROOT = "X'00000000000000000000000000000000'"
_NODES = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
            saved_tokens long, ends_sha256 string, head binary"""


def _said(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns as 128-bit ids and lengths, and a row without a turn for every listed conversation."""
    words = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    said = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(1).alias("said"),
        "turn",
        F.xxhash64(*words).alias("a"),
        F.xxhash64(F.lit(1), *words).alias("b"),
        F.length(words[1]).cast("long").alias("chars"),
    )
    if conversations is None:
        return said
    listed = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return said.unionByName(listed.withColumns({"said": F.lit(0), "a": F.lit(0), "b": F.lit(0), "chars": F.lit(0)}), allowMissingColumns=True)


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for every prefix of every conversation, the empty one included.

    A prefix is named by the exclusive or of the ids of its turns, each hashed
    with its place: a running value, so long conversations are not held.
    """
    order = Window.partitionBy("conv_id").orderBy("said", "turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = _said(turns, conversations).withColumns(
        {"depth": F.sum("said").over(so_far), "first": F.row_number().over(order) == 1, "ends": F.lead("said").over(order).isNull()}
    )
    halves = [F.bit_xor(F.when(F.col("said") == 1, F.xxhash64(h, "depth")).otherwise(0)).over(so_far) for h in ("a", "b")]
    placed = placed.withColumn("node", F.concat(*(F.unhex(F.lpad(F.hex(h), 16, "0")) for h in halves)))
    placed = placed.withColumn("parent", F.coalesce(F.lag("node").over(order), F.expr(_ROOT)))
    return placed.selectExpr(
        "conv_id",
        f"""inline(array_compact(array(
            if(first, named_struct('depth', 0L, 'node', {_ROOT}, 'parent', CAST(NULL AS BINARY), 'chars', 0L, 'ends', said = 0 AND ends), NULL),
            if(said = 1, named_struct('depth', depth, 'node', node, 'parent', parent, 'chars', chars, 'ends', ends), NULL))))""",
    )


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers whose rows come deepest first, equal nodes together, smallest conversation first."""
    names = [f.split()[0] for f in _NODES.split(",")]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary()]
    done: list[tuple] = []
    below: dict[bytes, list[int]] = {}
    waiting: dict[bytes, list[tuple]] = {}
    node = None

    def close() -> None:
        children, leaves, tokens = below.pop(node, (0, 1, 0))
        tokens += (members - 1) * chars
        done.extend((*child[:2], smallest, *child[2:], None) for child in waiting.pop(node, ()))
        row = (smallest, depth, members, children, leaves, tokens, digest.hexdigest())
        if node == container:
            done.append((*row[:2], above, *row[2:], parent))
            return
        sums = below.setdefault(parent, [0, 0, 0])
        sums[0] += 1
        sums[1] += leaves
        sums[2] += tokens
        waiting.setdefault(parent, []).append(row)

    def packed() -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[]] * len(names)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[2] != node or row[0] != container:
                if node is not None:
                    close()
                container, depth, node, smallest, parent, chars, _, above = row
                members, digest, ended = 0, hashlib.sha256(), False
            members += 1
            if row[6]:
                digest.update(f"{',' * ended}{row[3]}".encode())
                ended = True
        yield packed()
        done.clear()
    if node is not None:
        close()
    yield packed()


def _joined_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of every node; pieces of a node come together and in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == node:
                digest.update(b",")
            else:
                done.append((node, digest))
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        done = [(n, d.hexdigest()) for n, d in done if d]
        yield pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the conversations that end at heads, whatever their number."""
    pieces = rows.groupBy("node", F.floor(F.col("conv_id") / _IDS).alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("node", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(_joined_hash, "node binary, ends_sha256 string")


def _with_subtrees(heads: DataFrame) -> DataFrame:
    """``leaves`` and ``tokens`` of heads summed over all heads below; ``up`` doubles its reach every time."""
    heads = saved(heads, "heads")
    while not heads.filter("up IS NOT NULL").isEmpty():
        below = heads.groupBy(F.col("up").alias("node")).agg(F.sum("leaves").alias("_leaves"), F.sum("tokens").alias("_tokens"))
        farther = heads.select(F.col("node").alias("up"), F.col("up").alias("_up"))
        heads = saved(
            heads.join(below, "node", "left")
            .join(farther, "up", "left")
            .selectExpr("node", "_up AS up", "leaves + coalesce(_leaves, 0) AS leaves", "tokens + coalesce(_tokens, 0) AS tokens"),
            "heads",
        )
    return heads


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, capacity: int = 10_000) -> DataFrame:
    """One row for every distinct sequence of first turns of ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that starts with the sequence,
    ``depth`` its number of turns, ``parent_conv_id`` the ``conv_id`` of the
    sequence without its last turn. ``n_convs``, ``n_children`` and ``n_leaves``
    count conversations, next turns and childless nodes of the subtree.
    ``saved_tokens`` is what storing shared turns once saves in the subtree, in
    characters. ``ends_sha256`` is the hash of the comma-joined ids of the
    conversations that end here.

    Turns are taken by ``turn``, null first; equal ones in a fixed order, and
    repeated rows as further turns. Null roles and texts are empty. Rows without
    ``conv_id`` are left out. ``conversations`` (conv_id) may name conversations
    without any turn; they belong to the root. Without conversations there is no
    node. Other columns are ignored.
    """
    prefixes = saved(_prefixes(turns, conversations), "prefixes")
    crowd = prefixes.groupBy("node").agg(F.count("*").alias("members"), F.min("conv_id").alias("smallest"))
    crowd = saved(crowd.filter((F.col("members") > capacity) | (F.col("node") == F.expr(_ROOT))), "crowded")

    path = Window.partitionBy("conv_id").orderBy("depth")
    top = F.first(F.when(F.col("members").isNull(), F.col("node")), ignorenulls=True).over(path.rowsBetween(Window.unboundedPreceding, 0))
    placed = prefixes.join(crowd, "node", "left").withColumns({"container": top, "above": F.lag("smallest").over(path)})
    placed = saved(placed, "placed")

    suffixes = placed.filter("members IS NULL").select("container", "depth", "node", "conv_id", "parent", "chars", "ends", "above")
    suffixes = suffixes.repartition("container").sortWithinPartitions("container", F.desc("depth"), "node", "conv_id")
    nodes = saved(suffixes.mapInArrow(_sweep, _NODES), "nodes")

    heads = placed.filter("conv_id = smallest")
    tops = nodes.filter("head IS NOT NULL").select("head", F.lit(1).alias("children"), "n_leaves", "saved_tokens")
    inner = heads.filter("parent IS NOT NULL").selectExpr("parent AS head", "1 AS children", "0L AS n_leaves", "0L AS saved_tokens")
    sums = tops.union(inner).groupBy(F.col("head").alias("node")).agg(F.sum("children").alias("n_children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("tokens"))
    heads = saved(heads.join(sums, "node", "left"), "heads")
    totals = _with_subtrees(
        heads.selectExpr("node", "parent AS up", "if(n_children IS NULL, 1L, leaves) AS leaves", "(members - 1) * chars + coalesce(tokens, 0) AS tokens")
    )
    ends = _ends(placed.filter("members IS NOT NULL AND ends"))
    heads = (
        heads.drop("leaves", "tokens", "ends")
        .join(totals, "node")
        .join(ends, "node", "left")
        .select(
            "conv_id",
            "depth",
            F.col("above").alias("parent_conv_id"),
            F.col("members").alias("n_convs"),
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("tokens").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
    return nodes.drop("head").unionByName(heads)
