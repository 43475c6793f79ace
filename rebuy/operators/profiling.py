"""Column profiling as single-pass aggregates reshaped to one row per column.

No operator loops over columns with one job each: every statistic for every
column comes from one ``agg`` (or one distinct-value shuffle), and the result
is unpivoted into a tidy table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.operators.ordered import exact_quantiles

_FLOATING = (T.DoubleType, T.FloatType)


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, _FLOATING)


def present_value(df: DataFrame, c: str) -> Column:
    """The column as double with NaN turned into NULL (NULL and NaN both mean missing)."""
    col = F.col(f"`{c}`").cast("double")
    return F.when(~F.isnan(col), col) if _is_double(df, c) else col


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def _unstack(wide: DataFrame, names: Sequence[str], fields: Sequence[str], key: str = "COLUMN") -> DataFrame:
    """One-row ``wide`` with columns ``<field>__<i>`` -> one row per name with the fields."""
    structs = [
        F.struct(F.lit(n).alias(key), *[F.col(f"{fld}__{i}").alias(fld) for fld in fields]) for i, n in enumerate(names)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def describe_columns(
    df: DataFrame, cols: Sequence[str], approximate: bool = False, accuracy: int = 10_000
) -> DataFrame:
    """COUNT, MEAN, sample STD, MIN, quartiles (interpolated) and MAX over non-missing values.

    ``approximate=True`` takes the quartiles from a one-pass sketch (a value of
    the data within rank error ``1 / accuracy``) instead of exact order
    statistics.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = present_value(df, c)
        aggs += [
            F.count(v).alias(f"COUNT__{i}"),
            F.avg(v).alias(f"MEAN__{i}"),
            F.stddev_samp(v).alias(f"STD__{i}"),
            F.min(v).alias(f"MIN__{i}"),
            F.max(v).alias(f"MAX__{i}"),
        ]
        if approximate:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"QS__{i}"))
    fields = ["COUNT", "MEAN", "STD", "MIN", "MAX"] + (["QS"] if approximate else [])
    stats = _unstack(df.agg(*aggs), cols, fields)
    if approximate:
        quart = stats.select(
            "COLUMN",
            F.col("QS")[0].alias("Q25"),
            F.col("QS")[1].alias("Q50"),
            F.col("QS")[2].alias("Q75"),
        )
    else:
        clean = df.select(*[present_value(df, c).alias(c) for c in cols])
        q = exact_quantiles(clean, cols, [0.25, 0.5, 0.75])
        quart = q.groupBy("COLUMN").agg(
            F.max(F.when(F.col("Q") == 0.25, F.col("VALUE"))).alias("Q25"),
            F.max(F.when(F.col("Q") == 0.5, F.col("VALUE"))).alias("Q50"),
            F.max(F.when(F.col("Q") == 0.75, F.col("VALUE"))).alias("Q75"),
        )
    return stats.join(quart, "COLUMN", "left").select(
        "COLUMN",
        F.col("COUNT").cast("long"),
        F.col("MEAN").cast("double"),
        F.col("STD").cast("double"),
        F.col("MIN").cast("double"),
        F.col("Q25").cast("double"),
        F.col("Q50").cast("double"),
        F.col("Q75").cast("double"),
        F.col("MAX").cast("double"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: missing (NULL, or NaN for doubles) and present counts, coverage percent, incomplete flag."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        miss = (col.isNull() | F.isnan(col)) if _is_double(df, c) else col.isNull()
        aggs.append(F.count_if(miss).alias(f"MISSING__{i}"))
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("COLUMN"), F.col(f"MISSING__{i}").alias("MISSING")) for i, c in enumerate(cols)
    ]
    long = wide.select(F.explode(F.array(*structs)).alias("_r"), "_rows").select("_r.*", "_rows")
    coverage = F.lit(100.0) * (F.col("_rows") - F.col("MISSING")) / F.col("_rows")
    return long.select(
        "COLUMN",
        F.col("MISSING").cast("long"),
        (F.col("_rows") - F.col("MISSING")).cast("long").alias("PRESENT"),
        coverage.alias("COVERAGE_PCT"),
        (coverage < 100).alias("INCOMPLETE"),
    )


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct values per column, NULL counting as one value and NaN as one more.

    Computed as one distinct shuffle over (column, value) pairs, with a
    partial aggregate before the shuffle, instead of one exact distinct
    aggregate per column.
    """
    cols = list(cols or df.columns)

    def key(c: str) -> Column:
        # Adding 0.0 turns -0.0 into 0.0, so the two zeros count as one value.
        col = F.col(f"`{c}`")
        return (col + F.lit(0.0)).cast("string") if _is_double(df, c) else col.cast("string")

    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("COLUMN"), key(c).alias("v")) for c in cols])).alias("_p")
    ).select("_p.COLUMN", "_p.v")
    return pairs.distinct().groupBy("COLUMN").agg(F.count(F.lit(1)).alias("DISTINCT"))


def column_kinds(
    df: DataFrame, keys: Sequence[str] = ("CUSTOMER_ID", "ADDRESS_ID"), threshold: int = 12
) -> DataFrame:
    """'Continuous' (>= threshold distinct), 'Categorical' (fewer, no DECILE in name) or 'Other'."""
    numeric = set(numeric_columns(df, keys))
    counts = distinct_counts(df)
    is_numeric = F.col("COLUMN").isin(*numeric) if numeric else F.lit(False)
    kind = (
        F.when(~is_numeric, "Other")
        .when(F.col("DISTINCT") >= threshold, "Continuous")
        .when(~F.col("COLUMN").contains("DECILE"), "Categorical")
        .otherwise("Other")
    )
    return counts.select("COLUMN", F.col("DISTINCT").cast("long"), kind.alias("KIND"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bins over each column's [min, max]; last bin closed; empty bins included.

    Bin b covers [lo + (b-1)w, lo + bw). The bin index from the division is
    corrected against those same bounds, so floating-point rounding cannot
    put a value on the wrong side of a printed bound.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("FEATURE"), present_value(df, c).alias("x")) for c in cols])).alias(
            "_p"
        )
    ).select("_p.FEATURE", "_p.x").filter(F.col("x").isNotNull())
    ranges = long.groupBy("FEATURE").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    ranges = ranges.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    lo, w, x = F.col("lo"), F.col("w"), F.col("x")
    raw = F.floor((x - lo) / w).cast("int") + 1
    first = F.when(x < lo + (raw - 1) * w, raw - 1).when(x >= lo + raw * w, raw + 1).otherwise(raw)
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(first, F.lit(1)), F.lit(bins)))
    # ranges has one row per feature, so it is broadcast with a known bound.
    counts = long.join(F.broadcast(ranges), "FEATURE").groupBy("FEATURE", b.alias("BIN")).agg(
        F.count(F.lit(1)).alias("COUNT")
    )
    grid = ranges.select("FEATURE", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("BIN"))
    bidx = F.col("BIN")
    return grid.join(counts, ["FEATURE", "BIN"], "left").select(
        "FEATURE",
        F.col("BIN").cast("int"),
        (lo + (bidx - 1) * w).alias("LOWER"),
        (lo + bidx * w).alias("UPPER"),
        F.coalesce(F.col("COUNT"), F.lit(0)).cast("long").alias("COUNT"),
    )


def _pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are present; NULL for < 2 rows or zero variance."""
    den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    r = F.when((F.regr_count(y, x) >= 2) & (den > 0), F.regr_sxy(y, x) / den)
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson matrix over pairwise-complete rows as (A, B, R); symmetric, in one pass."""
    vals = {c: present_value(df, c) for c in cols}
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    wide = df.agg(*[_pearson(vals[cols[i]], vals[cols[j]]).alias(f"r_{i}_{j}") for i, j in pairs])
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"r_{min(i, j)}_{max(i, j)}"
            structs.append(F.struct(F.lit(a).alias("A"), F.lit(b).alias("B"), F.col(key).alias("R")))
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.A", "_r.B", F.col("_r.R").cast("double").alias("R"))


def rank_desc(df: DataFrame, value: str, name_col: str = "FEATURE", rank_col: str = "RANK") -> DataFrame:
    """Rank a feature-sized table by ``value`` descending, ties by name, NULL last."""
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(name_col).asc())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def target_correlation(df: DataFrame, cols: Sequence[str], label: str = "TARGET") -> DataFrame:
    """Features ranked by |r| with the label (r over rows where the feature is present)."""
    y = F.col(label).cast("double")
    wide = df.agg(*[_pearson(y, present_value(df, c)).alias(f"R__{i}") for i, c in enumerate(cols)])
    long = _unstack(wide, cols, ["R"], key="FEATURE").withColumn("ABS_R", F.abs("R"))
    return rank_desc(long, "ABS_R").select("FEATURE", F.col("R").cast("double"), F.col("ABS_R").cast("double"), "RANK")


def feature_drift(df: DataFrame, cols: Sequence[str], by: str = "COHORT", label: str = "TARGET") -> DataFrame:
    """Per (cohort, feature): rows, missing share, mean of present values, and the cohort's label rate."""
    aggs = [F.count(F.lit(1)).alias("ROWS"), F.avg(F.col(label).cast("double")).alias("POSITIVE_RATE")]
    for i, c in enumerate(cols):
        v = present_value(df, c)
        aggs += [F.count_if(v.isNull()).alias(f"miss__{i}"), F.avg(v).alias(f"mean__{i}")]
    g = df.groupBy(by).agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("FEATURE"), F.col(f"miss__{i}").alias("_miss"), F.col(f"mean__{i}").alias("MEAN"))
        for i, c in enumerate(cols)
    ]
    return g.select(by, "ROWS", "POSITIVE_RATE", F.explode(F.array(*structs)).alias("_r")).select(
        by,
        "_r.FEATURE",
        "ROWS",
        (F.col("_r._miss") / F.col("ROWS")).alias("MISSING_SHARE"),
        F.col("_r.MEAN").cast("double").alias("MEAN"),
        F.col("POSITIVE_RATE").cast("double"),
    )
