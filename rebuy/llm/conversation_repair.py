"""Repairs the turn structure of conversations at the least cost.

A sound conversation is one system turn at most, then user and assistant turns
in alternation, the assistant last. Every conversation gets an audit: one letter
per edit, K to keep a turn, R to give it the role that fits, D to delete it and
I to insert an empty one. A dynamic program finds the cheapest audit, the first
in ASCII order among equals.

The program keeps one audit for each role that the repaired conversation may end
in. Audits share their beginnings as linked nodes. To compare two, hashes of the
beginnings lead to their first difference in a logarithmic number of steps.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.llm.tables import saved

_AUDITS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_SPACE = " \t\n\x0b\x0c\r"
_MODULUS = (1 << 61) - 1
_BASE = 0x1B873593CC9E2D51 % _MODULUS
_ROLES = {"u": "user", "a": "assistant"}
_FOLLOWS = {"": "u", "s": "u", "a": "u", "u": "a"}


class Audits:
    """Strings that grow by one letter and share their beginnings; 0 is the empty one.

    Every node keeps its parent and one farther ancestor, chosen by depth alone
    (skew-binary lifting), so nodes of equal depth leap equally far.
    """

    def __init__(self) -> None:
        self.letter, self.parent, self.leap, self.depth, self.hash = (array("q", [0]) for _ in range(5))
        self.limit = 1 << 16

    def add(self, node: int, letter: str) -> int:
        """The audit ``node`` followed by ``letter``."""
        near = self.leap[node]
        far = self.leap[near]
        even = self.depth[node] - self.depth[near] == self.depth[near] - self.depth[far]
        self.letter.append(ord(letter))
        self.parent.append(node)
        self.leap.append(far if even else node)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * _BASE + ord(letter)) % _MODULUS)
        return len(self.letter) - 1

    def _cut(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.leap[node] if self.depth[self.leap[node]] >= depth else self.parent[node]
        return node

    def precedes(self, a: int, b: int) -> bool:
        """Whether audit ``a`` comes before ``b`` in ASCII order."""
        shorter = self.depth[a] < self.depth[b]
        depth = min(self.depth[a], self.depth[b])
        a, b = self._cut(a, depth), self._cut(b, depth)
        first = None
        while self.hash[a] != self.hash[b]:
            if self.hash[self.leap[a]] != self.hash[self.leap[b]]:
                a, b = self.leap[a], self.leap[b]
            else:
                first = (self.letter[a], self.letter[b])
                a, b = self.parent[a], self.parent[b]
        # Equal beginnings are one node. If hashes collided they are two, and the letters decide.
        while a != b:
            if self.letter[a] != self.letter[b]:
                first = (self.letter[a], self.letter[b])
            a, b = self.parent[a], self.parent[b]
        return first[0] < first[1] if first else shorter

    def text(self, node: int) -> str:
        letters = bytearray()
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return letters[::-1].decode()

    def keep(self, nodes: list[int]) -> list[int]:
        """The new numbers of ``nodes`` after all that they don't share in are dropped, once they are many."""
        if len(self.letter) < self.limit:
            return nodes
        used = bytearray(len(self.letter))
        used[0] = 1
        for node in nodes:
            while not used[node]:
                used[node] = 1
                node = self.parent[node]
        kept = [i for i, u in enumerate(used) if u]
        number = array("q", bytes(8 * len(used)))
        for new, old in enumerate(kept):
            number[old] = new
        self.letter, self.depth, self.hash = (array("q", (column[i] for i in kept)) for column in (self.letter, self.depth, self.hash))
        self.parent, self.leap = (array("q", (number[column[i]] for i in kept)) for column in (self.parent, self.leap))
        self.limit = max(1 << 16, 2 * len(kept))
        return [number[node] for node in nodes]


class CheapestRepair:
    """The cheapest audit of the turns read so far, for each role the repaired conversation may end in."""

    def __init__(self, rerole: int = 1, delete: int = 2, insert: int = 5, truncated: int = 5) -> None:
        self.rerole, self.delete, self.insert, self.truncated = rerole, delete, insert, truncated
        self.audits = Audits()
        self.best: dict[str, tuple[int, int]] = {"": (0, 0)}
        self._insert()

    def _offer(self, best: dict[str, tuple[int, int]], role: str, cost: int, node: int, letter: str) -> bool:
        held = best.get(role)
        if held and held[0] < cost:
            return False
        node = self.audits.add(node, letter)
        if held and held[0] == cost and not self.audits.precedes(node, held[1]):
            return False
        best[role] = (cost, node)
        return True

    def _insert(self) -> None:
        """Empty turns after the last one, as long as they make an ending cheaper."""
        changed = True
        while changed:
            changed = False
            for role, (cost, node) in list(self.best.items()):
                changed |= self._offer(self.best, _FOLLOWS[role], cost + self.insert, node, "I")

    def read(self, initial: str, fault: str) -> None:
        """Take one more turn, by the initial of its role and its fault, if any."""
        best: dict[str, tuple[int, int]] = {}
        extra = self.truncated if fault == "truncated" else 0
        for role, (cost, node) in self.best.items():
            self._offer(best, role, cost + self.delete, node, "D")
            if fault in ("blank", "duplicate"):
                continue
            fits = _FOLLOWS[role]
            self._offer(best, fits, cost + self.rerole + extra, node, "R")
            if initial == fits or (initial == "s" and not role):
                self._offer(best, initial, cost + extra, node, "K")
        nodes = self.audits.keep([node for _, node in best.values()])
        self.best = {role: (cost, node) for (role, (cost, _)), node in zip(best.items(), nodes, strict=True)}
        self._insert()

    def result(self) -> tuple[int, str]:
        """Cost and audit of the cheapest sound conversation."""
        ends = [self.best[role] for role in ("", "a") if role in self.best]
        cost, node = ends[0]
        for other, end in ends[1:]:
            if other < cost or (other == cost and self.audits.precedes(end, node)):
                cost, node = other, end
        return cost, self.audits.text(node)


def _ordered(turns: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the turns with a key of role and text, which orders turns of equal number."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return named.select(*columns, F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"), F.lit(1).alias("said"))


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest repair of conversations whose turns come together and in order."""
    names = [f.split()[0] for f in _AUDITS.split(",")]
    done: list[tuple] = []
    conversation = None

    def packed() -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[]] * len(names)
        types = [pa.int64()] * 7 + [pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def close() -> None:
        gaps = last - lowest + 1 - distinct if distinct else 0
        done.append((conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *repair.result()))

    for batch in batches:
        for conv_id, said, turn, a, b, initial, ending in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv_id != conversation:
                if conversation is not None:
                    close()
                conversation, repair, seen, before = conv_id, CheapestRepair(), set(), None
                lowest = last = None
                faults, illegal, distinct = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
            if not said:
                continue
            if turn is not None and turn != last:
                lowest = turn if lowest is None else lowest
                last = turn
                distinct += 1
            fault = "blank" if not ending else "duplicate" if (a, b) in seen else "truncated" if ending not in ".!?" else ""
            seen.add((a, b))
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            repair.read(initial, fault)
        yield packed()
        done.clear()
    if conversation is not None:
        close()
    yield packed()


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, null first; those of equal number in a fixed
    order, repeated rows next to each other. ``gaps`` counts missing turn
    numbers. Each turn counts for its first fault: ``blank`` has no characters
    but white space, ``duplicate`` repeats role and text of an earlier turn,
    ``truncated`` doesn't end in a full stop, exclamation or question mark.
    ``illegal`` counts neighbours whose roles can't follow each other. ``cost``
    and ``audit`` are those of the cheapest repair: R costs 1, D 2, I 5, a
    truncated turn that stays 5; blank and duplicate ones must go.

    Null roles and texts are empty. Rows without ``conv_id`` are left out.
    ``conversations`` (conv_id) may name conversations without any turn; their
    row has zeros and an empty audit. Other columns are ignored. Texts are not
    moved, and memory is about a hundred bytes a turn of one conversation.
    """
    rows = _ordered(turns, "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1).alias("ending"))
    if conversations is not None:
        listed = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(listed.withColumn("said", F.lit(0)), allowMissingColumns=True)
    rows = rows.select("conv_id", "said", "turn", "a", "b", "initial", "ending")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "said", "turn", "a", "b")
    return saved(rows.mapInArrow(_audit, _AUDITS), "audits")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after their audit, which comes as the first row of a conversation."""
    conversation, audit, at, before, place = None, "", 0, "", 0

    for batch in batches:
        out: list[tuple[int, int, str, str]] = []

        def say(role: str, text: str) -> None:
            nonlocal before, place
            out.append((conversation, place, role, text))
            before, place = role[:1], place + 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                say(_ROLES[_FOLLOWS[before]], "")
                at += 1

        for conv_id, said, role, text, letters in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "role", "text", "audit")), strict=True):
            if not said:
                conversation, audit, at, before, place = conv_id, letters, 0, "", 0
                insert()
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                say(role if edit == "K" else _ROLES[_FOLLOWS[before]], text)
            insert()
        columns = zip(*out, strict=True) if out else [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], ["conv_id", "turn", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of all conversations after the edits of their ``audits``.

    ``turn`` counts from 0. Turns of a conversation lie together and in order in
    the rows returned. Conversations that lose all turns have none.
    """
    rows = _ordered(turns, "conv_id", "turn", "role", "text")
    rows = rows.unionByName(audits.select("conv_id", "audit").withColumn("said", F.lit(0)), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "said", "turn", "a", "b")
    return rows.mapInArrow(_repair, "conv_id long, turn long, role string, text string")


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv_id == conversation:
                digest.update(b"\n")
            else:
                done.append((conversation, digest))
                conversation, digest = conv_id, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        done = [(c, d.hexdigest()) for c, d in done if d]
        yield pa.record_batch([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.record_batch([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repaired_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of every conversation that ``repaired_turns`` returned."""
    return repaired.mapInArrow(_hash, "conv_id long, repaired_sha256 string")
