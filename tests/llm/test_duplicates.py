"""Near-duplicate documents, fingerprints and repeated lines against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rebuy.llm.fingerprints import as_text, document_lanes, likeness, with_paragraphs, without_paragraphs
from rebuy.llm.line_dedup import all_within_edits, count_edits, deduplicate_lines, within_edits
from rebuy.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.conftest import prose


def _components(texts: dict[int, str], n: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = t.lower().split()
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_groups_of_edited_copies_equal_brute_force(spark):
    # Copies of a text with more and more words changed: links form chains, and some copies are just too far away.
    rng, texts = random.Random(3), {}
    for i in range(150):
        words = prose(i % 3, 80).split()
        for _ in range(rng.randrange(12)):
            words[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, words=2, percent=80).collect()}
    assert found == _components(texts, 2, 80)
    assert len(set(found.values())) > 3


def test_short_copies_with_a_word_added_are_linked(spark):
    # Made-up texts of 5 to 20 words, each with a copy that has one word more.
    texts = {}
    for i in range(400):
        words = [f"w{i}x{k}" for k in range(5 + i % 16)]
        texts[2 * i], texts[2 * i + 1] = " ".join(words), " ".join([*words, "more"])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, words=2, percent=80).collect()}
    assert found == {i: i - i % 2 for i in texts}


def test_odd_rows_keep_their_place(odd_docs, no_docs):
    found = [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates(odd_docs, words=2).collect()]
    assert len(found) == odd_docs.count()
    assert {i: c for i, _, c in found if i} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 9, 11: 11}
    assert {n for i, n, _ in found if i in (4, 5, 6)} == {0}
    kept = without_near_duplicates(odd_docs, words=2)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 4, 5, 6, 7, 9, 11]
    assert near_duplicates(no_docs).count() == 0


def test_a_repeated_row_that_is_kept_stays_once(spark):
    rows = [(1, prose(1), "a"), (1, prose(1), "a"), (2, prose(1), "a"), (3, prose(2), "b"), (3, prose(2), "b"), (4, None, "b"), (4, None, "b"), (None, prose(1), "c"), (None, prose(1), "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = without_near_duplicates(docs)
    assert sorted((r["doc_id"] or 0, r["source"]) for r in kept.collect()) == [(0, "c"), (0, "c"), (1, "a"), (3, "b"), (4, "b")]


def test_fingerprints_add_up(spark, odd_docs, no_docs):
    one, two = prose(1), prose(2)
    docs = spark.createDataFrame([(1, f"{one}\n{two}"), (2, f"{two}\n{one}"), (3, one), (4, two)], "doc_id long, text string")
    lanes = {r["doc_id"]: r["lanes"] for r in document_lanes(docs, ["doc_id"]).collect()}
    assert lanes[1] == lanes[2] != lanes[3]
    both = spark.createDataFrame([(lanes[1], lanes[3], lanes[4])], "w array<long>, a array<long>, b array<long>")
    w, a, b = (F.col(c) for c in "wab")
    row = both.select(with_paragraphs(a, b) == w, without_paragraphs(w, b) == a, likeness(w, w), likeness(a, b), F.length(as_text(w))).first()
    assert row[0] and row[1] and row[2] == 1.0 and row[3] < 0.6 and row[4] == 8 * len(lanes[1])
    odd = document_lanes(odd_docs, ["doc_id"]).collect()
    assert len(odd) == odd_docs.count()
    assert len({tuple(r["lanes"]) for r in odd if r["doc_id"] in (4, 5)}) == 1
    assert document_lanes(no_docs, ["doc_id"]).count() == 0


def test_a_word_put_in_first_keeps_a_long_paragraph_alike(spark):
    text = prose(1, 301)
    docs = spark.createDataFrame([(1, text), (2, f"new {text}")], "doc_id long, text string")
    lanes = {r["doc_id"]: r["lanes"] for r in document_lanes(docs, ["doc_id"]).collect()}
    both = spark.createDataFrame([(lanes[1], lanes[2])], "a array<long>, b array<long>")
    assert both.select(likeness(F.col("a"), F.col("b"))).first()[0] > 0.9


def test_repeated_lines_stay_once(spark, odd_docs, no_docs):
    line = prose(4, 40)
    near = line[:200] + "x" + line[201:]
    docs = spark.createDataFrame([(1, f"first\n{line}\n---"), (2, f"{line.upper()}!\nsecond\n---"), (3, f"{near}\nthird")], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in deduplicate_lines(docs).collect()}
    assert found == {1: (f"first\n{line}\n---", 0), 2: ("second\n---", 1), 3: ("third", 1)}
    odd = deduplicate_lines(odd_docs).collect()
    assert len(odd) == odd_docs.count() and sum(r["text"] is None for r in odd) == 2
    assert deduplicate_lines(no_docs).count() == 0


def test_most_near_lines_of_brute_force_are_found(spark):
    # Made-up lines of 40 to 300 letters, each with an edited copy: letters changed, or words replaced, added or left out.
    rng, lines = random.Random(5), []
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 10))) for _ in range(3000)]
    for i in range(600):
        line = rng.choices(words[:20], k=2 + i % 15) + rng.choices(words, k=5 + i % 30)
        rng.shuffle(line)
        copy = list(line)
        for _ in range(1 + len(line) // 20):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = [[copy[at] + "x"], [rng.choice(words)], [], [copy[at], "new"]][i % 4]
        lines += [" ".join(line), " ".join(copy)]
    assert min(map(len, lines)) > 20 and max(map(len, lines)) < 400
    near = [i for i in range(0, 1200, 2) if lines[i] != lines[i + 1] and within_edits(lines[i], lines[i + 1], int(0.1 * max(map(len, lines[i : i + 2]))))]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    gone = {r["doc_id"] for r in deduplicate_lines(docs).collect() if r["removed_lines"]}
    assert len(near) > 300
    assert sum(i + 1 in gone for i in near) >= 0.9 * len(near)
    assert all(i % 2 for i in gone)


def test_many_variants_of_a_line_leave_one(spark):
    # Made-up lines that differ in one word of forty, over more partitions than one.
    words = prose(6, 40).split()
    docs = spark.createDataFrame([(i, " ".join([*words[: i % 40], f"v{i}", *words[i % 40 + 1 :]])) for i in range(3000)], "doc_id long, text string")
    assert [r["doc_id"] for r in deduplicate_lines(docs.repartition(7)).collect() if not r["removed_lines"]] == [0]


def test_edits_equal_the_full_table():
    rng = random.Random(1)
    for _ in range(2000):
        a, b = ("".join(rng.choices("ab ", k=rng.randrange(12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = _next_row(row, i, x, b)
        assert all(within_edits(a, b, k) == (row[-1] <= k) for k in range(5))
        assert count_edits(a, b) == row[-1]


def test_edits_of_many_lines_at_once_equal_those_of_each():
    # Made-up lines of few letters, so that many alignments are equally good; some have letters beyond 16 bits.
    rng = random.Random(2)
    for letters, longest in (("ab ", 12), ("abcdefg ", 90), ("ab\U0001f600 ", 30)):
        a = ["".join(rng.choices(letters, k=rng.randrange(longest))) for _ in range(600)]
        b = [line if i % 3 else "".join(rng.choices(letters, k=rng.randrange(longest))) for i, line in enumerate(a)]
        for _ in range(4):
            b = [line[:at] + rng.choice(["", "a", "b "]) + line[at + rng.randrange(2) :] for line in b for at in [rng.randrange(len(line) + 1)]]
        edits = [count_edits(x, y) for x, y in zip(a, b, strict=True)]
        most = [max(0, n + rng.randrange(-2, 3)) for n in edits]
        assert all_within_edits(a, b, most).tolist() == [n <= k for n, k in zip(edits, most, strict=True)]


def _next_row(row: list[int], i: int, x: str, b: str) -> list[int]:
    out = [i]
    for j, y in enumerate(b, 1):
        out.append(min(row[j] + 1, out[-1] + 1, row[j - 1] + (x != y)))
    return out
