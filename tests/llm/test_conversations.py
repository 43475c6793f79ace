"""The prefix trie and the structure repair of conversations, against brute force. All turns here are made up."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rebuy.llm.conversation_repair import CheapestRepair, audit_conversations, repaired_hashes, repaired_turns
from rebuy.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node int, depth int"


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    below = {n: [m for m in members if m[: len(n)] == n] for n in members}
    children = {n: sum(len(m) == len(n) + 1 for m in below[n]) for n in members}
    out = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below[node] if m)
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[m] for m in below[node])
        out.add((min(ids), len(node), parent, len(ids), children[node], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("capacity", [0, 2, 1000])
def test_trie_of_shared_and_repeated_openings(spark, capacity):
    said = {
        1: [("user", "hello"), ("assistant", "hi"), ("user", "bye")],
        2: [("user", "hello"), ("assistant", "hi")],
        **{c: [("user", "hello"), ("assistant", "hi"), ("user", "bye")] for c in range(10, 40)},
        3: [("user", "hello"), ("assistant", "yes")],
        4: [("user", "hello")] * 60,
        -5: [("", "")],
        6: [],
    }
    rows = [(c, None if t == 0 else t, r or None, x or None, 7, 7) for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", 7, 7)], TURNS)
    ids = spark.createDataFrame([(c,) for c in [*said, 6, None]], "conv_id long")
    found = conversation_trie(turns, ids, capacity).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _trie(said)


def test_trie_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def _cheapest(turns: list[tuple[str, str]], costs: dict[str, int]) -> tuple[int, str]:
    """All edit sequences, with up to two insertions in each gap."""
    options = {"blank": "D", "duplicate": "D"}
    best = None
    for edits in product(*(options.get(fault, "DKR") for _, fault in turns)):
        for gaps in product(range(3), repeat=len(turns) + 1):
            for filled in product("ua", repeat=sum(gaps) + edits.count("R")):
                roles, fill, audit, cost = "", iter(filled), "", 0
                for i, gap in enumerate(gaps):
                    roles += "".join(next(fill) for _ in range(gap))
                    audit += "I" * gap
                    cost += costs["insert"] * gap
                    if i < len(turns):
                        initial, fault = turns[i]
                        audit += edits[i]
                        roles += {"D": "", "K": initial}.get(edits[i]) if edits[i] != "R" else next(fill)
                        cost += {"D": costs["delete"], "K": 0, "R": costs["rerole"]}[edits[i]]
                        cost += costs["truncated"] * (fault == "truncated" and edits[i] != "D")
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                    best = (cost, audit)
    return best


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("sua?"), st.sampled_from(["", "", "truncated", "blank"])), max_size=3),
    st.sampled_from([(1, 2, 5, 5), (2, 2, 1, 1), (3, 4, 1, 2), (1, 1, 1, 1)]),
)
def test_cheapest_repair_equals_brute_force(turns, prices):
    costs = dict(zip(("rerole", "delete", "insert", "truncated"), prices, strict=True))
    repair = CheapestRepair(**costs)
    for initial, fault in turns:
        repair.read(initial, fault)
    assert repair.result() == _cheapest(turns, costs)


def _plain(initials: str) -> tuple[int, str]:
    """The same program with whole strings, for turns without faults."""
    follows = {"": "u", "s": "u", "a": "u", "u": "a"}
    best = {"": (0, "")}
    for i in initials:
        step: dict[str, tuple[int, str]] = {}
        for role, (cost, audit) in best.items():
            offers = [(role, cost + 2, audit + "D"), (follows[role], cost + 1, audit + "R")]
            offers += [(i, cost, audit + "K")] if i == follows[role] or (i == "s" and not role) else []
            for end, price, edits in offers:
                step[end] = min(step.get(end, (price, edits)), (price, edits))
        best = step
    return min(best[r] for r in ("", "a") if r in best)


def test_ties_of_long_conversations():
    for initials in ("t" * 801, "uta" * 300, "uaau" * 251, "s" * 500):
        repair = CheapestRepair()
        repair.audits.limit = 500
        for i in initials:
            repair.read(i, "")
        assert repair.result() == _plain(initials)


def test_audits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 2, "assistant", "So."), (1, 5, "user", " \n"),
        (2, None, "user", "Hello!"), (2, 3, "user", "Well."), (3, 0, None, None), (4, 0, "user", "cut o"), (4, 1, "assistant", "Fine."),
        (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, 1, 1) for r in rows], TURNS)
    audits = audit_conversations(turns, spark.createDataFrame([(5,), (1,)], "conv_id long"))
    found = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (2, 1, 1, 0, 1, 4, "KKKDD"),
        2: (0, 0, 0, 0, 1, 1, "KR"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 1, 0, 4, "DD"),
        5: (0, 0, 0, 0, 0, 0, ""),
    }
    repaired = repaired_turns(turns, audits)
    texts = defaultdict(list)
    for r in sorted(repaired.collect()):
        texts[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert texts == {1: ["system:Be kind.", "user:Why?", "assistant:So."], 2: ["user:Hello!", "assistant:Well."]}
    hashes = {r["conv_id"]: r["repaired_sha256"] for r in repaired_hashes(repaired).collect()}
    assert hashes == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_repair_without_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert audit_conversations(none).collect() == []
    assert repaired_turns(none, audit_conversations(none)).collect() == []
