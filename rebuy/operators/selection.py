"""Feature selection and statistics, re-expressed as distributed aggregates.

Each statistic needs only feature-sized sufficient statistics (class sums,
class moments, the Gram matrix X'X), which one aggregate computes in a single
pass. Only those small matrices reach the driver, where the linear algebra
on 15 x 15 numbers happens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.operators.distributions import f_sf, t_ppf, t_sf_two_sided
from rebuy.operators.evaluation import feature_auc
from rebuy.operators.ordered import exact_quantiles
from rebuy.operators.profiling import distinct_counts, rank_desc


def candidate_kinds(df: DataFrame, cols: Sequence[str], threshold: int = 12) -> DataFrame:
    """(FEATURE, KIND) for the model features: Continuous, Categorical or Other by distinct count."""
    counts = distinct_counts(df, cols)
    kind = (
        F.when(F.col("DISTINCT") >= threshold, "Continuous")
        .when(~F.col("COLUMN").contains("DECILE"), "Categorical")
        .otherwise("Other")
    )
    return counts.select(F.col("COLUMN").alias("FEATURE"), kind.alias("KIND"))


def _long_class_sums(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Per (FEATURE, class): rows, sum, mean and within-class sum of squares."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.sum(x).alias(f"s__{i}"), F.var_pop(x).alias(f"v__{i}")]
    g = df.groupBy(F.col(label).alias("_class")).agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("FEATURE"), F.col(f"s__{i}").alias("s"), F.col(f"v__{i}").alias("v"))
        for i, c in enumerate(cols)
    ]
    return g.select("_class", "n", F.explode(F.array(*structs)).alias("_r")).select(
        "_class", "n", "_r.FEATURE", "_r.s", (F.col("_r.v") * F.col("n")).alias("ssw")
    )


def chi2_scores(df: DataFrame, cols: Sequence[str], label: str = "TARGET") -> DataFrame:
    """Chi-squared of feature sums across classes: sum_c (O_c - E_c)^2 / E_c, E_c = share_c x total.

    NULL when the feature's total is 0. Negative input is an error for this
    statistic and is reported as NULL.
    """
    per_class = _long_class_sums(df, cols, label)
    totals = per_class.groupBy("FEATURE").agg(F.sum("s").alias("_total"), F.sum("n").alias("_rows"))
    j = per_class.join(totals, "FEATURE")
    expected = F.col("n") / F.col("_rows") * F.col("_total")
    term = F.try_divide((F.col("s") - expected) * (F.col("s") - expected), expected)
    return j.groupBy("FEATURE").agg(
        F.when(F.first("_total") != 0, F.sum(term)).alias("CHI2"),
    )


def anova_f(df: DataFrame, cols: Sequence[str], label: str = "TARGET") -> DataFrame:
    """One-way ANOVA F between label classes: (SSB / (g - 1)) / (SSW / (n - g)); NULL when SSW = 0."""
    per_class = _long_class_sums(df, cols, label)
    g = per_class.groupBy("FEATURE").agg(
        F.sum("n").alias("_n"),
        F.count(F.lit(1)).alias("_g"),
        F.sum("s").alias("_s"),
        F.sum("ssw").alias("_ssw"),
        F.collect_list(F.struct("n", "s")).alias("_classes"),
    )
    mean = F.col("_s") / F.col("_n")
    ssb = F.aggregate(
        "_classes",
        F.lit(0.0),
        lambda acc, c: acc + c["n"] * (c["s"] / c["n"] - mean) * (c["s"] / c["n"] - mean),
    )
    f = (ssb / (F.col("_g") - 1)) / (F.col("_ssw") / (F.col("_n") - F.col("_g")))
    return g.select("FEATURE", F.when(F.col("_ssw") > 0, f).alias("F"))


def select_k_best(scores: DataFrame, value: str, k: int) -> DataFrame:
    ranked = rank_desc(scores, value)
    return ranked.withColumn("SELECTED", F.col("RANK") <= k)


def chi2_select(df: DataFrame, cols: Sequence[str], label: str = "TARGET", k: int = 5) -> DataFrame:
    """Categorical candidates (< 12 distinct values, no DECILE in the name) ranked by chi-squared."""
    cand = candidate_kinds(df, cols).filter(F.col("KIND") == "Categorical").select("FEATURE")
    scores = chi2_scores(df, cols, label).join(cand, "FEATURE")
    return select_k_best(scores, "CHI2", k).select("FEATURE", F.col("CHI2").cast("double"), "RANK", "SELECTED")


def anova_select(df: DataFrame, cols: Sequence[str], label: str = "TARGET", k: int = 6) -> DataFrame:
    """Continuous candidates (>= 12 distinct values) ranked by the ANOVA F statistic."""
    cand = candidate_kinds(df, cols).filter(F.col("KIND") == "Continuous").select("FEATURE")
    scores = anova_f(df, cols, label).join(cand, "FEATURE")
    return select_k_best(scores, "F", k).select("FEATURE", F.col("F").cast("double"), "RANK", "SELECTED")


def gram(df: DataFrame, cols: Sequence[str], intercept: bool = False, y: str | None = None) -> dict:
    """X'X (and X'y, y'y, n when ``y`` is given) from one aggregate; feature-sized result."""
    xs = [F.lit(1.0)] * intercept + [F.col(f"`{c}`").cast("double") for c in cols]
    p = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"g_{i}_{j}"))
    if y is not None:
        yc = F.col(y).cast("double")
        aggs += [F.sum(xs[i] * yc).alias(f"xy_{i}") for i in range(p)] + [F.sum(yc * yc).alias("yy"), F.sum(yc).alias("sy")]
    row = df.agg(*aggs).first()
    G = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            G[i, j] = G[j, i] = row[f"g_{i}_{j}"] or 0.0
    out = {"n": int(row["n"]), "G": G}
    if y is not None:
        out["Xy"] = np.array([row[f"xy_{i}"] or 0.0 for i in range(p)])
        out["yy"] = float(row["yy"] or 0.0)
        out["sy"] = float(row["sy"] or 0.0)
    return out


def _scaled_inverse(G: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Column lengths and the inverse of ``G`` scaled to a unit diagonal; None when ``G`` is singular.

    Scaling first keeps one column of large values from making the others look collinear.
    """
    lengths = np.sqrt(np.diag(G))
    if G.size == 0 or not lengths.all():
        return None
    scaled = G / np.outer(lengths, lengths)
    s = np.linalg.svd(scaled, compute_uv=False)
    if s[-1] <= s[0] * G.shape[0] * np.finfo(float).eps * 16:
        return None
    return lengths, np.linalg.inv(scaled)


def vif_values(df: DataFrame, cols: Sequence[str]) -> list[float | None]:
    """Uncentred VIF of each feature: G[i,i] x inv(G)[i,i] with G = X'X and no constant."""
    found = _scaled_inverse(gram(df, cols)["G"])
    return [None] * len(cols) if found is None else [float(v) for v in np.diag(found[1])]


def vif(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(FEATURE, VIF) for each feature; NULL for all when X'X is singular."""
    values = vif_values(df, cols)
    return spark.createDataFrame(list(zip(cols, values)), "FEATURE string, VIF double")


def univariate_auc(df: DataFrame, cols: Sequence[str], label: str = "TARGET") -> DataFrame:
    """Features ranked by single-feature AUC on raw values (direction from the class means)."""
    long = df.select(
        F.col(label).alias("TARGET"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("FEATURE"), F.col(f"`{c}`").cast("double").alias("VALUE")) for c in cols])
        ).alias("_p"),
    ).select("TARGET", "_p.FEATURE", "_p.VALUE")
    auc = feature_auc(long.filter(F.col("VALUE").isNotNull()), label="TARGET")
    return rank_desc(auc, "AUC").select("FEATURE", F.col("AUC").cast("double"), "RANK")


OLS_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype)
        for name, dtype in [
            ("TERM", T.StringType()),
            ("COEF", T.DoubleType()),
            ("STD_ERR", T.DoubleType()),
            ("T", T.DoubleType()),
            ("P_VALUE", T.DoubleType()),
            ("CI_LOW", T.DoubleType()),
            ("CI_HIGH", T.DoubleType()),
            ("N", T.LongType()),
            ("R2", T.DoubleType()),
            ("ADJ_R2", T.DoubleType()),
            ("F", T.DoubleType()),
            ("AIC", T.DoubleType()),
            ("BIC", T.DoubleType()),
        ]
    ]
)


def ols_fit(df: DataFrame, cols: Sequence[str], label: str = "TARGET") -> dict:
    """Least squares of the label on an intercept and ``cols`` from the normal equations.

    Raises ``ValueError`` when the design is singular.
    """
    s = gram(df, cols, intercept=True, y=label)
    G, Xy, n = s["G"], s["Xy"], s["n"]
    k = G.shape[0]
    found = _scaled_inverse(G)
    if n <= k or found is None:
        raise ValueError("singular design: the features are collinear or there are too few rows")
    lengths, inv = found
    inv = inv / np.outer(lengths, lengths)
    beta = inv @ Xy
    ssr = max(s["yy"] - 2 * beta @ Xy + beta @ G @ beta, 0.0)
    tss = s["yy"] - s["sy"] ** 2 / n
    dof = n - k
    sigma2 = ssr / dof
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    tcrit = t_ppf(0.975, dof)
    r2 = 1.0 - ssr / tss if tss > 0 else math.nan
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof if tss > 0 else math.nan
    fstat = ((tss - ssr) / (k - 1)) / sigma2 if sigma2 > 0 else math.nan
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0) if ssr > 0 else math.inf
    return {
        "terms": ["const", *cols],
        "coef": beta,
        "se": se,
        "n": n,
        "k": k,
        "r2": r2,
        "adj_r2": adj,
        "f": fstat,
        "f_pvalue": f_sf(fstat, k - 1, dof),
        "aic": -2 * llf + 2 * k,
        "bic": -2 * llf + k * math.log(n),
        "tcrit": tcrit,
        "dof": dof,
    }


def ols_summary(spark: SparkSession, df: DataFrame, cols: Sequence[str], label: str = "TARGET") -> DataFrame:
    """Coefficient table with standard errors, t tests and 95% intervals, plus fit statistics."""
    fit = ols_fit(df, cols, label)
    rows = []
    for name, b, se in zip(fit["terms"], fit["coef"], fit["se"]):
        t = float(b / se) if se > 0 else math.nan
        rows.append(
            (
                name,
                float(b),
                float(se),
                t,
                float(t_sf_two_sided(t, fit["dof"])),
                float(b - fit["tcrit"] * se),
                float(b + fit["tcrit"] * se),
                int(fit["n"]),
                float(fit["r2"]),
                float(fit["adj_r2"]),
                float(fit["f"]),
                float(fit["aic"]),
                float(fit["bic"]),
            )
        )
    return spark.createDataFrame(rows, OLS_SCHEMA)


def robust_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Median and interquartile range per column (exact, interpolated), feature-sized."""
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).collect()
    stats: dict[str, dict[float, float]] = {}
    for r in q:
        stats.setdefault(r["COLUMN"], {})[round(r["Q"], 6)] = r["VALUE"]
    out = {}
    for c in cols:
        s = stats.get(c, {})
        med = s.get(0.5, 0.0) or 0.0
        iqr = (s.get(0.75, 0.0) or 0.0) - (s.get(0.25, 0.0) or 0.0)
        out[c] = (float(med), float(iqr))
    return out


def robust_scale(df: DataFrame, cols: Sequence[str], scaler: dict[str, tuple[float, float]], keep: Sequence[str] = ()) -> DataFrame:
    """(x - median) / IQR per column, or x - median when the IQR is 0; one projection."""
    out = []
    for c in cols:
        med, iqr = scaler[c]
        x = F.col(f"`{c}`").cast("double") - F.lit(med)
        out.append((x / F.lit(iqr) if iqr != 0 else x).alias(c))
    return df.select(*[F.col(f"`{k}`") for k in keep], *out)
