"""Small odd tables that the corpus operators are tried on."""

from __future__ import annotations

import pytest

WORDS = "the quick brown fox jumps over a lazy dog while seven old owls watch from their high dark tree and never say one word".split()


def prose(seed: int, n: int = 60) -> str:
    """Made-up text: the same seed gives the same words."""
    return " ".join(WORDS[(seed * 7919 + i * i * (seed + 3) + i) % len(WORDS)] + str((seed + i) % 97) for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns with names that operators use inside."""
    long = prose(5, 40_000)
    rows = [
        (1, prose(1), "en", "a"), (2, prose(1), "en", "a"), (2, prose(1), "en", "a"), (3, prose(1, 59) + " end", None, None),
        (4, None, "en", "a"), (5, "", "en", "b"), (6, " \n\t ", None, "b"), (7, long, "en", "b"), (8, long + " more", "en", "b"),
        (None, prose(2), "en", None), (None, None, None, None), (9, "one", "en", "c"), (10, "ONE", "en", "c"), (11, "12 -- 34", "en", "c"),
    ]
    return spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, lang string, source string, node int, component string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
