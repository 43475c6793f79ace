"""Mixing sources to target weights by weighted sampling without replacement.

Efraimidis and Spirakis (2006): every document draws an exponential key with
its quality weight as the rate, and the documents with the smallest keys are a
weighted sample. Where the words reach the target is found from small tables of words
per key range, refined until the range with the cut holds few documents; only
those are sorted row by row.

A source whose target exceeds its size is taken whole as often as it fits
(complete epochs) before the rest is sampled. Everything is DataFrame
expressions, and keys are hashes of the id and text, so reruns agree.

Defined results: a null text has size 0 and is never taken; a null source is a
source of its own; repeated rows are documents of their own with equal keys;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.llm.tables import saved

#: A key range with the cut of a source is split into so many until it holds at most CUT_ROWS documents.
RANGES = 256
CUT_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of words between space and 0x09-0x0D characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_quality(text: Column) -> Column:
    """A weight from 0.1 to 1 that falls with the share of characters that are no letters, marks or spaces."""
    junk = F.length(text) - F.length(F.translate(text, "0123456789!#$%&*+/<=>@[\\]^_`{|}~", ""))
    return F.greatest(F.lit(0.1), 1 - 3 * F.coalesce(junk / F.greatest(F.length(text), F.lit(1)), F.lit(0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], epochs: int) -> DataFrame:
    """Adds ``target`` to a table with source and source_size, one row per source.

    ``weights`` repeat over the sources in code point order, null last. The
    targets sum to the total size. A target stops at ``epochs`` times its
    source's size and the excess goes to the others by weight: in order of
    size per weight, a source is full when its share of what the smaller ones
    leave exceeds its limit.
    """
    columns = sizes.columns
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    sizes = sizes.withColumn("_weight", weight).withColumn("_limit", F.lit(epochs) * F.col("source_size"))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    sizes = sizes.withColumn("_level", left / F.sum("_weight").over(after))
    sizes = sizes.withColumn("_full", F.col("_level") * F.col("_weight") > F.col("_limit"))
    level = F.min(F.when(~F.col("_full"), F.struct(F.col("_limit") / F.col("_weight"), F.col("_level")))).over(everything)["_level"]
    return sizes.select(*columns, F.when(F.col("_full"), F.col("_limit")).otherwise(level * F.col("_weight")).cast("double").alias("target"))


def mix_sources(docs: DataFrame, quality: Column, weights: tuple[float, ...] = (5.0, 2.0, 1.0), epochs: int = 3) -> DataFrame:
    """``docs`` (doc_id, text, source and any others but text) with size, source_size, target and taken.

    ``taken`` is the number of words that the mix takes of the document,
    repeats counted: ``size`` times the complete epochs of its source, and once
    more if it is sampled. ``quality`` is a positive weight; larger ones are
    sampled first.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**52)) + 0.5) / 2**52
    key = F.log(-F.log(uniform) / F.greatest(quality, F.lit(1e-6)))  # in logarithms, so that all weights spread alike
    drawn = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("_key"))
    drawn = saved(drawn, "drawn")

    totals = saved(drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")), "totals")
    targets = source_targets(totals, weights, epochs)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targeted = targets.withColumn("_repeats", repeats).withColumn("_rest", F.col("target") - F.col("_repeats") * F.col("source_size"))
    targeted = saved(targeted, "targets")
    plan = targeted.withColumns({"_low": F.lit(-50.0), "_high": F.lit(50.0), "_before": F.lit(0).cast("long")})
    while not (wide := plan.filter(f"_rows > {CUT_ROWS} AND _high - _low > 1e-9")).isEmpty():
        ranges = drawn.join(wide.drop("_rows").withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
        width = (F.col("_high") - F.col("_low")) / RANGES
        ranges = ranges.filter("_key >= _low AND _key < _high").withColumn("_range", F.floor((F.col("_key") - F.col("_low")) / width))
        ranges = ranges.groupBy(*[c for c in plan.columns if c != "_rows"], "_range").agg(F.sum("size").alias("_words"), F.count("*").alias("_rows"))
        running = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranges = ranges.withColumn("_reached", F.col("_before") + F.sum("_words").over(running))
        cut = ranges.filter("_reached > _rest AND _reached - _words <= _rest")
        low = F.col("_low") + F.col("_range") * width
        cut = cut.withColumns({"_high": low + width, "_low": low, "_before": F.col("_reached") - F.col("_words")}).select(plan.columns)
        plan = saved(cut.union(plan.filter(f"_rows <= {CUT_ROWS} OR _high - _low <= 1e-9")), "ranges")

    cuts = plan.select(F.col("source").alias("_s"), "_low", "_high", "_before")
    known = ["doc_id", "source", "size", "_key", "source_size", "target", "_repeats", "_rest"]
    placed = drawn.join(targeted.withColumnRenamed("source", "_t"), F.col("source").eqNullSafe(F.col("_t"))).select(known)
    placed = placed.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left")
    within = F.coalesce((F.col("_key") >= F.col("_low")) & (F.col("_key") < F.col("_high")), F.lit(False))
    whole = placed.filter(~within).withColumn("_sampled", F.coalesce(F.col("_key") < F.col("_low"), F.lit(False)))

    # In the range with the cut: all that fit in order of key, passing over documents larger than what is still missing.
    edge = placed.filter(within).withColumns({"_gap": F.col("_rest") - F.col("_before"), "_sampled": F.lit(False)})
    for _ in range(3):
        open_ = ~F.col("_sampled") & (F.col("size") <= F.col("_gap"))
        in_order = Window.partitionBy("source").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        edge = edge.withColumn("_reached", F.sum(F.when(open_, F.col("size"))).over(in_order))
        edge = edge.withColumn("_new", open_ & (F.col("_reached") <= F.col("_gap")))
        filled = F.coalesce(F.sum(F.when(F.col("_new"), F.col("size"))).over(Window.partitionBy("source")), F.lit(0))
        edge = edge.withColumns({"_gap": F.col("_gap") - filled, "_sampled": F.col("_sampled") | F.col("_new")})
    copies = F.col("_repeats") + F.col("_sampled").cast("long")
    return whole.unionByName(edge.select(whole.columns)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken")
    )
