"""Model evaluation as aggregates: confusion counts, reports, metrics, ROC and AUC, lift.

Every report is one aggregate over the scored rows (partial aggregation
before the shuffle), reshaped into a small tidy table. ROC and AUC work on
per-score class counts with a bucketed running sum, so no step orders the
whole population in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.columns import fixed_decile, pct
from rebuy.operators.ordered import exact_quantiles, running_totals

DECILES = tuple(range(1, 11))


def _div(a: Column, b: Column) -> Column:
    """a / b, with 0 / 0 (or any division by zero) giving 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _div(F.lit(2.0) * p * r, p + r)


def confusion_matrix(scored: DataFrame, actual: str = "TARGET", predicted: str = "PREDICTED") -> DataFrame:
    """Four rows (ACTUAL, PREDICTED) in {0,1}^2, zero cells included, with row and total shares."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    counts = scored.agg(
        *[F.count_if((F.col(actual) == a) & (F.col(predicted) == p)).alias(f"c{a}{p}") for a, p in cells]
    )
    long = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("ACTUAL"), F.lit(p).alias("PREDICTED"), F.col(f"c{a}{p}").alias("ROWS"))
                    for a, p in cells
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    by_actual = Window.partitionBy("ACTUAL")
    everything = Window.partitionBy(F.lit(0))
    return long.select(
        F.col("ACTUAL").cast("int"),
        F.col("PREDICTED").cast("int"),
        F.col("ROWS").cast("long"),
        _div(F.col("ROWS"), F.sum("ROWS").over(by_actual)).alias("ROW_SHARE"),
        _div(F.col("ROWS"), F.sum("ROWS").over(everything)).alias("TOTAL_SHARE"),
    )


def _class_counts(scored: DataFrame, actual: str, predicted: str, by: Sequence[str]) -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    agg = [
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    ]
    return scored.groupBy(*by).agg(*agg) if by else scored.agg(*agg)


def classification_report(
    scored: DataFrame, actual: str = "TARGET", predicted: str = "PREDICTED", by: Sequence[str] = ()
) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted means and accuracy.

    Any 0 / 0 gives 0. One row per (group, LABEL) with LABEL in '0', '1',
    'macro avg', 'weighted avg'; ACCURACY repeats on every row of the group.
    """
    c = _class_counts(scored, actual, predicted, by)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    f1, f0 = _f1(p1, r1), _f1(p0, r0)

    def row(label: str, prec: Column, rec: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("LABEL"),
            prec.alias("PRECISION"),
            rec.alias("RECALL"),
            f.alias("F1"),
            support.cast("long").alias("SUPPORT"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row(
            "weighted avg",
            _div(p0 * s0 + p1 * s1, n),
            _div(r0 * s0 + r1 * s1, n),
            _div(f0 * s0 + f1 * s1, n),
            n,
        ),
    )
    return c.select(*by, F.explode(rows).alias("r"), _div(tp + tn, n).alias("ACCURACY")).select(
        *by, "r.LABEL", "r.PRECISION", "r.RECALL", "r.F1", "r.SUPPORT", "ACCURACY"
    )


def score_metrics(
    scored: DataFrame,
    label: str = "TARGET",
    p: str = "P",
    predicted: str = "PREDICTED",
    by: Sequence[str] = (),
    eps: float = 1e-15,
) -> DataFrame:
    """Accuracy, mean log-likelihood (``neg_log_loss``, <= 0) and class-1 precision, recall, F1."""
    y, prob = F.col(label).cast("double"), F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1.0 - eps))
    a, pr = F.col(label), F.col(predicted)
    aggs = [
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(a == pr).alias("_correct"),
        F.avg(y * F.log(prob) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - prob)).alias("NEG_LOG_LOSS"),
        F.count_if((a == 1) & (pr == 1)).alias("_tp"),
        F.count_if((a == 0) & (pr == 1)).alias("_fp"),
        F.count_if((a == 1) & (pr == 0)).alias("_fn"),
    ]
    m = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    precision, recall = _div(F.col("_tp"), F.col("_tp") + F.col("_fp")), _div(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    return m.select(
        *by,
        "ROWS",
        _div(F.col("_correct"), F.col("ROWS")).alias("ACCURACY"),
        "NEG_LOG_LOSS",
        precision.alias("PRECISION"),
        recall.alias("RECALL"),
        _f1(precision, recall).alias("F1"),
    )


def _score_counts(scored: DataFrame, label: str, p: str, by: Sequence[str]) -> DataFrame:
    return scored.groupBy(*by, p).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_curve(scored: DataFrame, label: str = "TARGET", p: str = "P", by: Sequence[str] = ()) -> DataFrame:
    """(POINT, THRESHOLD, FPR, TPR) at every distinct score, from a first point at +infinity.

    Collinear points are kept. Rates are taken at ``score >= threshold``.
    """
    counts = _score_counts(scored, label, p, by)
    ranked = running_totals(counts, p, ["pos", "neg"], by, descending=True)
    curve = ranked.select(
        *by,
        F.col("_rank").cast("long").alias("POINT"),
        F.col(p).cast("double").alias("THRESHOLD"),
        F.try_divide(F.col("_cum_neg").cast("double"), F.col("_total_neg")).alias("FPR"),
        F.try_divide(F.col("_cum_pos").cast("double"), F.col("_total_pos")).alias("TPR"),
    )
    first = (
        counts.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")) if by else counts.agg(F.count(F.lit(1)).alias("_n"))
    ).select(
        *by,
        F.lit(0).cast("long").alias("POINT"),
        F.lit(math.inf).alias("THRESHOLD"),
        F.lit(0.0).alias("FPR"),
        F.lit(0.0).alias("TPR"),
    )
    return first.unionByName(curve)


def _auc_from_counts(counts: DataFrame, p: str, by: Sequence[str]) -> DataFrame:
    ranked = running_totals(counts, p, ["pos", "neg"], by, descending=True)
    above = F.col("_cum_pos") - F.col("pos")
    area = F.col("neg") * (above + F.col("pos") / 2.0)
    aggs = [
        F.sum("pos").alias("POSITIVES"),
        F.sum("neg").alias("NEGATIVES"),
        F.sum(area).alias("_area"),
    ]
    g = ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)
    return g.select(
        *by,
        F.col("POSITIVES").cast("long"),
        F.col("NEGATIVES").cast("long"),
        F.try_divide(F.col("_area"), F.col("POSITIVES").cast("double") * F.col("NEGATIVES")).alias("AUC"),
    )


def roc_auc(
    scored: DataFrame, label: str = "TARGET", p: str = "P", by: str | None = "COHORT", overall: str | None = "ALL"
) -> DataFrame:
    """Area under the ROC curve with ties counting one half, per group and, unless ``overall`` is None, over all rows.

    NULL when a class is absent. The overall row reuses the per-group score
    counts, so the rows are scanned once.
    """
    if by is None:
        return _auc_from_counts(_score_counts(scored, label, p, ()), p, ())
    counts = _score_counts(scored, label, p, [by])
    if overall is None:
        return _auc_from_counts(counts, p, [by])
    everything = counts.groupBy(p).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).withColumn(
        by, F.lit(overall)
    )
    both = counts.unionByName(everything)
    return _auc_from_counts(both, p, [by])


def feature_auc(long: DataFrame, feature: str = "FEATURE", value: str = "VALUE", label: str = "TARGET") -> DataFrame:
    """Single-feature AUC on raw values: A, or 1 - A when the class-1 mean is lower, 0.5 when equal."""
    counts = long.groupBy(feature, value).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    auc = _auc_from_counts(counts, value, [feature])
    means = counts.groupBy(feature).agg(
        F.try_divide(F.sum(F.col(value) * F.col("pos")), F.sum("pos")).alias("_m1"),
        F.try_divide(F.sum(F.col(value) * F.col("neg")), F.sum("neg")).alias("_m0"),
    )
    a = F.col("AUC")
    return auc.join(means, feature).select(
        feature,
        F.when(a.isNull(), F.lit(None))
        .when(F.col("_m1") > F.col("_m0"), a)
        .when(F.col("_m1") < F.col("_m0"), F.lit(1.0) - a)
        .otherwise(F.lit(0.5))
        .alias("AUC"),
    )


def class_mix(scored: DataFrame, actual: str = "TARGET", predicted: str = "PREDICTED") -> DataFrame:
    """Rows per (actual, predicted) pair that occurs, with percent of all rows (2 decimals, half up)."""
    counts = scored.groupBy(F.col(actual).alias("ACTUAL"), F.col(predicted).alias("PREDICTED")).agg(
        F.count(F.lit(1)).alias("ROWS")
    )
    total = F.sum("ROWS").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        F.col("ACTUAL").cast("int"), F.col("PREDICTED").cast("int"), "ROWS", pct(F.col("ROWS"), total).alias("PCT")
    )


def probability_bands(scored: DataFrame, p: str = "P", low: float = 0.3, high: float = 0.5) -> DataFrame:
    """Share of rows with P <= low ('low'), low < P <= high ('mid') and P > high ('high'); all three rows."""
    prob = F.col(p)
    bands = [("low", prob <= low), ("mid", (prob > low) & (prob <= high)), ("high", prob > high)]
    counts = scored.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(cond).alias(name) for name, cond in bands])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("BAND"), F.col(name).alias("ROWS"), F.col("_n").alias("_n")) for name, _ in bands])
        ).alias("b")
    ).select("b.BAND", "b.ROWS", pct(F.col("b.ROWS"), F.col("b._n")).alias("PCT"))


def default_threshold_conditions(p: str = "P", label: str = "TARGET") -> dict[str, Column]:
    """The named threshold checks of a scoring review."""
    prob, y = F.col(p), F.col(label)
    return {
        "p_le_0.3": prob <= 0.3,
        "p_lt_0.3": prob < 0.3,
        "p_ge_0.65_actual_0": (prob >= 0.65) & (y == 0),
        "p_gt_0.65_actual_0": (prob > 0.65) & (y == 0),
        "p_gt_0.5_actual_1": (prob > 0.5) & (y == 1),
    }


def threshold_audit(scored: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Rows meeting each named condition and their share of all rows, in one aggregate."""
    names = list(conditions)
    counts = scored.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(conditions[n]).alias(f"_c{i}") for i, n in enumerate(names)]
    )
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("CONDITION"), F.col(f"_c{i}").alias("ROWS")) for i, n in enumerate(names)])
        ).alias("c"),
        "_n",
    ).select("c.CONDITION", "c.ROWS", F.try_divide(F.col("c.ROWS").cast("double"), F.col("_n")).alias("SHARE"))


def cohort_capture(scored: DataFrame, flag: str = "OAD", predicted: str = "PREDICTED", by: str = "COHORT") -> DataFrame:
    """Per cohort: flagged rows, percent of them predicted not to return, and all predicted returners."""
    f, pr = F.col(flag), F.col(predicted)
    g = scored.groupBy(by).agg(
        F.count_if(f == 1).alias("OAD_ROWS"),
        F.count_if((f == 1) & (pr == 0)).alias("_oad0"),
        F.count_if(pr == 1).alias("PREDICTED_1_ROWS"),
    )
    return g.select(
        by,
        "OAD_ROWS",
        F.try_divide(F.lit(100.0) * F.col("_oad0"), F.col("OAD_ROWS")).alias("OAD_PREDICTED_0_PCT"),
        "PREDICTED_1_ROWS",
    )


def decile_lift(scored: DataFrame, label: str = "TARGET", decile: str = "DECILE", by: str = "COHORT") -> DataFrame:
    """Observed rate per (cohort, decile) against the cohort's overall rate."""
    g = (
        scored.filter(F.col(decile).isNotNull())
        .groupBy(by, decile)
        .agg(F.count(F.lit(1)).alias("ROWS"), F.count_if(F.col(label) == 1).alias("POSITIVES"))
    )
    cohort = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("_cohort_rows"), F.count_if(F.col(label) == 1).alias("_cohort_pos")
    )
    rate = F.col("POSITIVES") / F.col("ROWS")
    base = F.try_divide(F.col("_cohort_pos").cast("double"), F.col("_cohort_rows"))
    return g.join(cohort, by).select(
        by,
        F.col(decile).cast("long").alias("DECILE"),
        "ROWS",
        "POSITIVES",
        rate.alias("RATE"),
        F.when(F.col("_cohort_pos") > 0, rate / base).alias("LIFT"),
    )


def decile_distribution(scored: DataFrame, decile: str = "DECILE") -> DataFrame:
    """Rows per decile 1..10, empty deciles included; NULL deciles are not counted."""
    counts = scored.agg(*[F.count_if(F.col(decile) == d).alias(f"d{d}") for d in DECILES])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(d).cast("long").alias("DECILE"), F.col(f"d{d}").alias("ROWS")) for d in DECILES])).alias(
            "d"
        )
    ).select("d.DECILE", "d.ROWS")


PERCENT_STEPS = tuple(range(0, 101, 10))


def quantile_edges(scored: DataFrame, p: str = "P", steps: Sequence[int] = PERCENT_STEPS[:-1]) -> DataFrame:
    """Exact percentiles of the scores with linear interpolation (``(n - 1) q``)."""
    q = exact_quantiles(scored, [p], [s / 100 for s in steps])
    return q.select(F.round(F.col("Q") * 100).cast("int").alias("Q"), F.col("VALUE").alias("EDGE"))


def approx_quantile_edges(
    scored: DataFrame, p: str = "P", steps: Sequence[int] = PERCENT_STEPS[:-1], accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles (a value of the data within rank error ``1 / accuracy``) in one pass."""
    edges = scored.agg(F.percentile_approx(p, [s / 100 for s in steps], accuracy).alias("e"))
    return edges.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(s) for s in steps]).alias("Q"), F.col("e").alias("EDGE"))).alias("z")
    ).select(F.col("z.Q").cast("int").alias("Q"), F.col("z.EDGE").alias("EDGE"))


def data_edges(scored: DataFrame, p: str = "P", repeated: bool = False) -> list[float]:
    """Eleven exact decile edges of ``p`` (0th to 100th percentile); raises on duplicate edges unless ``repeated``."""
    rows = quantile_edges(scored, p, PERCENT_STEPS).collect()
    edges = [r["EDGE"] for r in sorted(rows, key=lambda r: r["Q"])]
    if len(edges) != 11 or any(e is None for e in edges):
        raise ValueError("no scores to take decile edges from")
    if not repeated and len(set(edges)) < 11:
        raise ValueError(f"decile edges are not unique: {edges}")
    return edges


def quantile_decile(scored: DataFrame, p: str = "P", best: int = 1) -> DataFrame:
    """Deciles on edges taken from the scores themselves; equal scores share a decile."""
    return scored.withColumn("DECILE", fixed_decile(p, data_edges(scored, p), best))


def approx_decile_distribution(scored: DataFrame, p: str = "P", accuracy: int = 10_000) -> DataFrame:
    """Rows per data-driven decile on approximate inner edges and exact min and max.

    Edges come from one sketch pass; counts are exact for the returned edges.
    Decile 10 also holds P equal to the minimum; coinciding edges give 0 rows.
    """
    inner = [s / 100 for s in range(10, 100, 10)]
    stats = scored.agg(
        F.min(p).alias("lo"), F.max(p).alias("hi"), F.percentile_approx(p, inner, accuracy).alias("mid")
    ).first()
    if stats["lo"] is None:
        edges = [None] * 11
    else:
        edges = [float(stats["lo"]), *[float(v) for v in stats["mid"]], float(stats["hi"])]
    prob = F.col(p)
    aggs = []
    for d in DECILES:
        lower, upper = edges[10 - d], edges[11 - d]
        if lower is None:
            cond = F.lit(False)
        else:
            cond = (prob > F.lit(lower)) & (prob <= F.lit(upper))
            if d == 10:
                cond = cond | (prob == F.lit(lower))
        aggs.append(F.count_if(cond).alias(f"d{d}"))
    counts = scored.agg(*aggs)
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(d).cast("long").alias("DECILE"),
                        F.lit(edges[10 - d]).cast("double").alias("LOWER"),
                        F.lit(edges[11 - d]).cast("double").alias("UPPER"),
                        F.col(f"d{d}").alias("ROWS"),
                    )
                    for d in DECILES
                ]
            )
        ).alias("d")
    ).select("d.DECILE", "d.LOWER", "d.UPPER", "d.ROWS")


def rank_by_score(df: DataFrame, score: str, tie_break: Sequence[str], k: int | None = None) -> DataFrame:
    """Descending sort by ``score`` with ascending tie-breaks, optionally the top ``k`` with RANK."""
    order = [F.col(score).desc(), *[F.col(c).asc() for c in tie_break]]
    if k is None:
        return df.orderBy(*order)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("RANK", F.row_number().over(Window.orderBy(*order)).cast("int"))
