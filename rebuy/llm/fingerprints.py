"""Document fingerprints that add up: homomorphic multiset hashes of paragraphs.

After Bellare and Micciancio (1997): every paragraph is hashed to a wide vector and
a document is the sum of its paragraphs' vectors modulo 2^32. The order of
paragraphs doesn't matter, and a paragraph is put in or taken out by adding or
subtracting its vector.

The first lanes are hashes of whole paragraphs and tell documents apart. The
others count, over all pairs of adjacent words of the paragraph, one bit of each pair's hash; seen
as sums of +1 and -1 they keep angles, so two fingerprints also say how alike
their documents are.

All work is done by built-in functions. Defined results: a null text is an empty
one; repeated rows are returned each; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARAGRAPH_LANES = 8
LIKENESS_LANES = 64
_LOW = 2**32 - 1


def document_lanes(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``lanes``, the fingerprint vector, for every row of ``docs`` with these keys and ``text``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*keys, F.xxhash64(text).alias("_text"), F.posexplode(F.split(text, "\n")).alias("_number", "_paragraph"))
    hashes = [F.xxhash64(F.lit(i), "_paragraph").alias(f"_h{i}") for i in range(PARAGRAPH_LANES // 2)]
    rows = rows.select(*keys, "_text", "_number", *hashes, F.regexp_extract_all("_paragraph", F.lit(r"\S+"), F.lit(0)).alias("_words"))
    # Every word with the next one; a single word stands alone.
    word = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 1, F.lit(1))).alias("_word")
    after = F.slice("_words", F.lit(2), F.size("_words")).alias("_after")
    rows = rows.select(*keys, "_text", "_number", *[f"_h{i}" for i in range(PARAGRAPH_LANES // 2)], word, after)
    pairs = F.posexplode_outer(F.arrays_zip("_word", "_after")).alias("_place", "_pair")
    rows = rows.select(*keys, "_text", "_number", *[f"_h{i}" for i in range(PARAGRAPH_LANES // 2)], pairs)

    first = F.coalesce(F.col("_place") == 0, F.lit(True))
    whole = [F.sum(F.when(first, half)).alias(f"_w{i}{j}") for i in range(PARAGRAPH_LANES // 2) for j, half in enumerate(_halves(F.col(f"_h{i}")))]
    rows = rows.withColumn("_bits", F.coalesce(F.when(F.col("_pair").isNotNull(), F.xxhash64("_pair._word", "_pair._after")), F.lit(0)))
    # Each sum holds two counters of 32 bits.
    ones = [F.sum(F.shiftrightunsigned("_bits", i).bitwiseAND(F.lit(2**32 + 1))).alias(f"_c{i}") for i in range(LIKENESS_LANES // 2)]
    summed = rows.groupBy(*keys, "_text").agg(
        *whole, *ones, F.count("_pair").alias("_pairs"), F.count(F.when(first & (F.col("_number") == 0), 1)).alias("_copies")
    )
    # Rows that are equal were summed together, so each has an equal share.
    low = [F.col(f"_c{i}").bitwiseAND(F.lit(_LOW)) for i in range(LIKENESS_LANES // 2)]
    high = [F.shiftrightunsigned(f"_c{i}", 32) for i in range(LIKENESS_LANES // 2)]
    sums = [*(F.col(f"_w{i}{j}") for i in range(PARAGRAPH_LANES // 2) for j in range(2)), F.col("_pairs"), *low, *high]
    lanes = F.array(*[(s / F.col("_copies")).cast("long").bitwiseAND(F.lit(_LOW)) for s in sums])
    return summed.select(*keys, lanes.alias("lanes"), F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy")).drop("_copy")


def _halves(h: Column) -> tuple[Column, Column]:
    return h.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(h, 32)


def with_paragraphs(lanes: Column, others: Column) -> Column:
    """The fingerprint of a document after the paragraphs of another fingerprint were put in."""
    return F.zip_with(lanes, others, lambda a, b: (a + b).bitwiseAND(F.lit(_LOW)))


def without_paragraphs(lanes: Column, others: Column) -> Column:
    """The fingerprint of a document after the paragraphs of another fingerprint were taken out."""
    return F.zip_with(lanes, others, lambda a, b: (a - b).bitwiseAND(F.lit(_LOW)))


def as_text(lanes: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits, eight for each lane."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are by their fingerprints, from 0 to 1: the cosine of their word pairs, estimated."""
    at = PARAGRAPH_LANES + 1
    signed = lambda lanes: F.transform(F.slice(lanes, at + 1, LIKENESS_LANES), lambda x: (2 * x - F.element_at(lanes, at)).cast("double"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    product = lambda x, y: total(F.zip_with(signed(x), signed(y), lambda p, q: p * q))
    length = F.sqrt(product(a, a) * product(b, b))
    return F.when(a == b, 1.0).when(length == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(product(a, b), length))))
