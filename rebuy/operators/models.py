"""Rival classifiers on Spark MLlib, and cross-validated search.

The rivals are MLlib estimators configured to optimise the same objective as
the models they stand in for; the search runs each (setting, fold) fit as a
Spark job, several at a time from a thread pool, so the cluster stays busy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.constants import MODEL_FEATURES
from rebuy.sources.sinks import replace_table

_VEC = "_features"


def assemble(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Features as one MLlib vector column (only at the MLlib boundary)."""
    return VectorAssembler(inputCols=list(features), outputCol=_VEC, handleInvalid="keep").transform(df)


def class1_probability(model, df: DataFrame, out: str = "P") -> DataFrame:
    """Apply an MLlib classifier and keep P(class 1) as a double column."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop("probability", "rawPrediction", "prediction", _VEC)


def weighted_rows(df: DataFrame, label: str, weights: tuple[float, float] | None) -> DataFrame:
    """Add a ``_w`` row weight from per-class weights (1.0 when none)."""
    if weights is None:
        return df.withColumn("_w", F.lit(1.0))
    return df.withColumn("_w", F.when(F.col(label) == 1, F.lit(float(weights[1]))).otherwise(F.lit(float(weights[0]))))


def fit_logistic(
    train: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    label: str = "TARGET",
    C: float = 1.0,
    class_weights: tuple[float, float] | None = None,
):
    """L2 logistic regression with intercept: C x sum of weighted log loss + 1/2 |w|^2.

    MLlib minimises mean weighted loss + regParam/2 |w|^2, so regParam =
    1 / (C x total weight). Features are used as given (no standardisation);
    a tight tolerance makes the fit the unique optimum.
    """
    rows = weighted_rows(assemble(train, features), label, class_weights)
    total = rows.agg(F.sum("_w")).first()[0]
    lr = LogisticRegression(
        featuresCol=_VEC,
        labelCol=label,
        weightCol="_w",
        regParam=1.0 / (C * total),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-10,
    )
    return lr.fit(rows)


def fit_boosted_trees(
    train: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    label: str = "TARGET",
    max_depth: int = 5,
    rounds: int = 100,
    seed: int = 42,
):
    """Gradient-boosted binary trees on log loss (no categorical features declared)."""
    gbt = GBTClassifier(
        featuresCol=_VEC, labelCol=label, maxDepth=max_depth, maxIter=rounds, seed=seed, lossType="logistic", maxBins=64
    )
    return gbt.fit(assemble(train, features))


def f1_class1(scored: DataFrame, label: str = "TARGET", p: str = "P", threshold: float = 0.5) -> float:
    pred = F.col(p) > threshold
    y = F.col(label) == 1
    r = scored.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"), F.count_if(~pred & y).alias("fn")).first()
    denom = 2 * r["tp"] + r["fp"] + r["fn"]
    return 2 * r["tp"] / denom if denom else 0.0


def recall_class1(scored: DataFrame, label: str = "TARGET", p: str = "P", threshold: float = 0.5) -> float:
    y = F.col(label) == 1
    r = scored.agg(F.count_if((F.col(p) > threshold) & y).alias("tp"), F.count_if(y).alias("pos")).first()
    return r["tp"] / r["pos"] if r["pos"] else 0.0


def cross_validate(
    rows: DataFrame,
    settings: Sequence[dict],
    fit_score: Callable[[DataFrame, DataFrame, dict], float],
    folds: int,
    fold_col: str = "FOLD",
    parallelism: int = 4,
) -> list[float]:
    """Mean score of each setting over ``folds`` folds; fits run concurrently as separate Spark jobs."""
    tasks = [(i, f) for i in range(len(settings)) for f in range(folds)]

    def run(task):
        i, f = task
        train = rows.filter(F.col(fold_col) != f)
        held = rows.filter(F.col(fold_col) == f)
        return i, fit_score(train, held, settings[i])

    scores: dict[int, list[float]] = {i: [] for i in range(len(settings))}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for i, s in pool.map(run, tasks):
            scores[i].append(s)
    return [sum(v) / len(v) for _, v in sorted(scores.items())]


def staged_recall(model, held: DataFrame, rounds: Sequence[int], label: str = "TARGET") -> dict[int, float]:
    """Class-1 recall of the first ``r`` boosting rounds, for each ``r``, in one pass over ``held``.

    Boosting builds trees in order and, without subsampling, the first ``r``
    trees of a longer fit are exactly an ``r``-round fit. The margin of the
    first ``r`` trees is the weighted sum of their predictions; class 1 when
    it is positive (probability above 0.5).
    """
    df = assemble(held)
    trees = model.trees
    for i, tree in enumerate(trees):
        df = tree.copy().setFeaturesCol(_VEC).setPredictionCol(f"_t{i}").transform(df)
    weights = model.treeWeights
    y = F.col(label) == 1
    aggs = [F.count_if(y).alias("_pos")]
    for r in rounds:
        margin = F.lit(0.0)
        for i in range(min(r, len(trees))):
            margin = margin + F.col(f"_t{i}") * F.lit(float(weights[i]))
        aggs.append(F.count_if(y & (margin > 0)).alias(f"_tp{r}"))
    row = df.agg(*aggs).first()
    return {r: (row[f"_tp{r}"] / row["_pos"] if row["_pos"] else 0.0) for r in rounds}


def logistic_probability(model, features: Sequence[str] = MODEL_FEATURES) -> F.Column:
    """P(class 1) of a fitted binary logistic model as a column expression.

    sigmoid(intercept + sum of coefficient x feature), built from the fitted
    numbers: no model object travels with the tasks and the expression stays
    in generated code.
    """
    margin = F.lit(float(model.intercept))
    for name, w in zip(features, model.coefficients.toArray()):
        margin = margin + F.col(f"`{name}`").cast("double") * F.lit(float(w))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def save_logistic(spark: SparkSession, model, scaler: dict[str, tuple[float, float]], features: Sequence[str], table: str) -> None:
    """Replace the catalog table ``table`` with one row per feature: centre, scale and coefficient.

    The intercept is the row without a feature.
    """
    rows = [(f, *scaler[f], float(w)) for f, w in zip(features, model.coefficients.toArray(), strict=True)]
    rows.append((None, None, None, float(model.intercept)))
    replace_table(spark.createDataFrame(rows, "FEATURE string, CENTER double, SCALE double, COEFFICIENT double").coalesce(1), table)


def load_logistic(spark: SparkSession, table: str) -> F.Column:
    """P(class 1) of a saved logistic model as an expression over features as delivered, not yet scaled."""
    margin = F.lit(0.0)
    for row in spark.table(table).collect():
        value = F.lit(row["COEFFICIENT"])
        if row["FEATURE"] is not None:
            centred = F.col(f"`{row['FEATURE']}`").cast("double") - F.lit(row["CENTER"])
            value = value * (centred / F.lit(row["SCALE"]) if row["SCALE"] else centred)
        margin = margin + value
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
