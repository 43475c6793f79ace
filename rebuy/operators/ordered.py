"""Order statistics without single-task windows: running totals, ranks, exact quantiles.

A window with no partition (or partitioned only by a binary label) runs in one
task. Instead, the ordering key is cut into ranges, more for more rows, from an
approximate quantile sketch; each bucket is totalled, bucket offsets come from
a window over the tiny totals table, and the running sum is finished by a
window partitioned by (group, bucket). Work spreads over ``buckets x groups``
tasks and results are exact whatever the bucket edges are.

Exact quantiles use the same machinery over distinct-value counts, so memory
holds one row per distinct value and partition, never a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one range of the ordering key holds about, and the least and most ranges.
ROWS_PER_RANGE = 1_000_000
FEWEST_RANGES, MOST_RANGES = 16, 4096


def _bucket_expr(key: Column, edges: Sequence[float]) -> Column:
    """Number of edges strictly below ``key`` (the key appears once in the expression)."""
    if not edges:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < key))


def _bucket_edges(df: DataFrame, order_col: str, buckets: int | None) -> list[float]:
    """Edges of ``buckets`` ranges, or of as many as the number of rows asks for; one pass either way."""
    if buckets is not None and buckets <= 1:
        return []
    finest = buckets or MOST_RANGES
    probs = [i / finest for i in range(1, finest)]
    sketch = df.select(F.col(order_col).cast("double").alias("_k")).filter(F.col("_k").isNotNull() & ~F.isnan("_k"))
    row = sketch.agg(F.percentile_approx("_k", probs, max(1000, 2 * finest)).alias("e"), F.count(F.lit(1)).alias("n")).first()
    wanted = buckets or min(MOST_RANGES, max(FEWEST_RANGES, row["n"] // ROWS_PER_RANGE))
    edges = row["e"] or []
    return sorted({edges[i * finest // wanted - 1] for i in range(1, wanted)}) if edges else []


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    descending: bool = False,
    buckets: int | None = None,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``_cum_<v>`` (inclusive running sum in key order) and ``_total_<v>`` per group.

    Rows with equal keys are summed in ``tie_cols`` order (or arbitrarily),
    so callers that need tie-insensitive sums aggregate equal keys first.
    Adds ``_rank``: 1-based row position within the group.
    """
    group_cols = list(group_cols)
    edges = _bucket_edges(df, order_col, buckets)
    key = F.col(order_col).cast("double")
    with_bucket = df.withColumn("_bucket", _bucket_expr(key, edges))
    if descending:
        with_bucket = with_bucket.withColumn("_bucket", F.lit(len(edges)) - F.col("_bucket"))
    totals = with_bucket.groupBy(*group_cols, "_bucket").agg(
        F.count(F.lit(1)).alias("_bucket_rows"), *[F.sum(v).alias(f"_bucket_{v}") for v in value_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols,
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset_rows"),
        *[F.coalesce(F.sum(f"_bucket_{v}").over(before), F.lit(0)).alias(f"_offset_{v}") for v in value_cols],
        *[F.sum(f"_bucket_{v}").over(whole).alias(f"_total_{v}") for v in value_cols],
        F.sum("_bucket_rows").over(whole).alias("_total_rows"),
    )
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(order, *tie_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rank_w = Window.partitionBy(*group_cols, "_bucket").orderBy(order, *tie_cols)
    joined = with_bucket.join(offsets, [*group_cols, "_bucket"], "inner")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.row_number().over(rank_w) + F.col("_offset_rows")).alias("_rank"),
        *[(F.sum(v).over(within) + F.col(f"_offset_{v}")).alias(f"_cum_{v}") for v in value_cols],
        *[F.col(f"_total_{v}") for v in value_cols],
        F.col("_total_rows"),
    )


def exact_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles at position ``(n - 1) q`` of the sorted non-missing values.

    Returns ``(*group_cols, COLUMN, Q, VALUE)``. Works on distinct-value
    counts: one shuffle to count values, one bucketed running count, then two
    order statistics per quantile. NULL and NaN are left out.
    """
    group_cols = list(group_cols)
    long = df.select(
        *group_cols,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("COLUMN"), F.col(f"`{c}`").cast("double").alias("v")) for c in value_cols])
        ).alias("_kv"),
    ).select(*group_cols, "_kv.COLUMN", "_kv.v")
    long = long.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = long.groupBy(*group_cols, "COLUMN", "v").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_totals(counts, "v", ["c"], [*group_cols, "COLUMN"], buckets=buckets)
    q = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("Q")
    pos = (F.col("_total_c") - 1) * F.col("Q")
    start = F.col("_cum_c") - F.col("c")
    with_q = ranked.select(*group_cols, "COLUMN", "v", "c", "_cum_c", "_total_c", q)
    lo, hi = F.floor(pos), F.ceil(pos)
    hits = with_q.select(
        *group_cols,
        "COLUMN",
        "Q",
        (pos - lo).alias("frac"),
        F.when((lo >= start) & (lo < F.col("_cum_c")), F.col("v")).alias("v_lo"),
        F.when((hi >= start) & (hi < F.col("_cum_c")), F.col("v")).alias("v_hi"),
    ).filter(F.col("v_lo").isNotNull() | F.col("v_hi").isNotNull())
    out = hits.groupBy(*group_cols, "COLUMN", "Q").agg(
        F.max("v_lo").alias("v_lo"), F.max("v_hi").alias("v_hi"), F.max("frac").alias("frac")
    )
    return out.select(
        *group_cols,
        "COLUMN",
        "Q",
        (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("VALUE"),
    )


def quantile_row(quantiles: DataFrame, column: str, probs: Sequence[float]) -> list[float]:
    """Bring a handful of quantile values of one column to the driver, in ``probs`` order."""
    rows = {round(r["Q"], 12): r["VALUE"] for r in quantiles.filter(F.col("COLUMN") == column).collect()}
    return [rows.get(round(float(p), 12)) for p in probs]
