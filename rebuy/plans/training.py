"""Training jobs: the production extra-trees model, its variants and rivals, and search.

Every job trains on the labelled extract cleaned as for scoring, holds out
about a fifth of customers (all rows of a customer on one side, by a seeded
hash of the id), and scores every labelled row with the fitted model.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.constants import MODEL_FEATURES
from rebuy.functions.cleaning import preprocess
from rebuy.functions.columns import fixed_decile, predicted_class
from rebuy.operators import evaluation as ev
from rebuy.operators import extra_trees as et
from rebuy.operators import models as md
from rebuy.operators import selection as sel
from rebuy.operators.evaluation import data_edges
from rebuy.operators.forest import ForestModel, Tree
from rebuy.operators.profiling import rank_desc
from rebuy.operators.sampling import stratified_folds, train_test_split
from rebuy.plans.extract import labelled, read_extract
from rebuy.sources.sinks import stage
from rebuy.sources.store import run_path

log = logging.getLogger(__name__)

FEATURES = list(MODEL_FEATURES)
IDS = ("CUSTOMER_ID", "COHORT", "PREVIOUS_PURCHASE")

# The production model's fixed settings.
PRODUCTION_PARAMS = et.ExtraTreesParams(
    n_estimators=100,
    max_depth=10,
    min_samples_split=2,
    min_samples_leaf=2,
    max_features="sqrt",
    min_impurity_decrease=1e-5,
    class_weight="balanced",
    bootstrap=True,
    seed=42,
)


def split_rows(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Cleaned labelled extract rows with ``IS_TEST`` (about 20% of customers)."""
    rows = preprocess(labelled(read_extract(spark, source_dir)))
    return train_test_split(rows, "CUSTOMER_ID", 0.2, seed)


def row_keys(df: DataFrame) -> list[str]:
    """Columns whose hash identifies a row for bootstrap draws."""
    return [c for c in df.columns if c != "IS_TEST"]


def _score(rows: DataFrame, model: ForestModel) -> DataFrame:
    return rows.select(*IDS, "IS_TEST", model.probability(rows).alias("P"))


def fit_and_score(
    spark: SparkSession, source_dir: str, params: et.ExtraTreesParams, table: str
) -> DataFrame:
    """Fit extra trees on the training rows, save and reload the model, score all labelled rows."""
    rows = split_rows(spark, source_dir)
    train = rows.filter(~F.col("IS_TEST"))
    model = et.fit_extra_trees(train, params, FEATURES, "TARGET", row_keys(rows))
    model.save(spark, table)
    return _score(rows, ForestModel.load(spark, table))


def fit_extra_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """The production classifier with fixed settings; P for every labelled row."""
    return fit_and_score(spark, source_dir, PRODUCTION_PARAMS, "extra_trees_model")


def fit_extra_trees_pruned(spark: SparkSession, source_dir: str, ccp_alpha: float = 0.001) -> DataFrame:
    """The production settings with each tree pruned by minimal cost-complexity pruning."""
    params = et.ExtraTreesParams(**{**PRODUCTION_PARAMS.as_dict(), "ccp_alpha": ccp_alpha})
    return fit_and_score(spark, source_dir, params, "extra_trees_pruned_model")


def oob_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-bag accuracy of the production settings on the training rows."""
    rows = split_rows(spark, source_dir)
    train = rows.filter(~F.col("IS_TEST"))
    keys = row_keys(rows)
    model = et.fit_extra_trees(train, PRODUCTION_PARAMS, FEATURES, "TARGET", keys)
    oob = et.oob_predictions(train, model, PRODUCTION_PARAMS, keys)
    scored = oob.filter(F.col("OOB_P").isNotNull())
    correct = (F.when(F.col("OOB_P") > 0.5, 1).otherwise(0) == F.col("TARGET")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("ROWS_SCORED"), F.avg(correct).alias("OOB_ACCURACY"))


# ----------------------------------------------------------------- rivals
def _scaled(rows: DataFrame, fit_on: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Robust-scale the model features with medians and quartiles of ``fit_on`` rows."""
    scaler = sel.robust_scaler(fit_on, FEATURES)
    return sel.robust_scale(rows, FEATURES, scaler, keep=keep)


def fit_logistic(spark: SparkSession, source_dir: str, C: float = 1.0) -> DataFrame:
    """The L2 logistic rival on features scaled by training-row medians and quartiles."""
    rows = split_rows(spark, source_dir)
    scaled = _scaled(rows, rows.filter(~F.col("IS_TEST")), (*IDS, "IS_TEST", "TARGET"))
    model = md.fit_logistic(scaled.filter(~F.col("IS_TEST")), FEATURES, "TARGET", C)
    return scaled.select(*IDS, "IS_TEST", md.logistic_probability(model, FEATURES).alias("P"))


def fit_boosted_trees(spark: SparkSession, source_dir: str, max_depth: int = 5, rounds: int = 100) -> DataFrame:
    """The gradient-boosted trees rival (log loss, fixed seed)."""
    rows = split_rows(spark, source_dir)
    model = md.fit_boosted_trees(rows.filter(~F.col("IS_TEST")), FEATURES, "TARGET", max_depth, rounds)
    return md.class1_probability(model, md.assemble(rows)).select(*IDS, "IS_TEST", "P")


# Trees of any depth; each split is the best of many thresholds for a few random features.
SCREENING_PARAMS = et.ExtraTreesParams(n_estimators=30, max_depth=None, criterion="gini", thresholds=16, class_weight=None, seed=0)


def forest_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features ranked by Gini importance of a 30-tree random forest without depth limit over all labelled rows."""
    rows = preprocess(labelled(read_extract(spark, source_dir)))
    values = et.forest_importances(rows, SCREENING_PARAMS, FEATURES, "TARGET").tolist()
    table = spark.createDataFrame(list(zip(FEATURES, values)), "FEATURE string, IMPORTANCE double")
    return rank_desc(table, "IMPORTANCE").select("FEATURE", "IMPORTANCE", "RANK")


# ----------------------------------------------------------------- search
def save_mllib(model, path: str) -> str:
    """Store an MLlib model in the new folder ``path`` and log where it is."""
    model.write().save(path)
    log.info("model saved in %s", path)
    return path


LOGISTIC_SPACE = [(c, w / 100) for c in (0.01, 1.0) for w in range(5, 100, 10)]
BOOSTED_GRID = [(d, r) for d in (5, 10, 15) for r in (100, 110, 120, 130, 140)]


def _training_folds(spark: SparkSession, source_dir: str, k: int, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    rows = split_rows(spark, source_dir, seed)
    train = rows.filter(~F.col("IS_TEST"))
    return rows, stratified_folds(train.drop("IS_TEST"), "TARGET", k, seed)


def random_search(
    spark: SparkSession, source_dir: str, n_iter: int = 3, folds: int = 5, seed: int = 42, table: str = "logistic_model"
) -> DataFrame:
    """Randomised 5-fold search of the logistic rival over C and class-0 weight, scored by class-1 F1.

    The best setting is refitted on all training rows and saved with its scaler as ``table``.
    """
    _, train = _training_folds(spark, source_dir, folds, seed)
    scaler = sel.robust_scaler(train, FEATURES)
    scaled = sel.robust_scale(train, FEATURES, scaler, keep=(*IDS, "TARGET", "FOLD")).persist()
    picks = np.random.default_rng(seed).choice(len(LOGISTIC_SPACE), size=n_iter, replace=False)
    settings = [{"C": LOGISTIC_SPACE[i][0], "w0": LOGISTIC_SPACE[i][1]} for i in picks]

    def fit_score(tr: DataFrame, held: DataFrame, s: dict) -> float:
        m = md.fit_logistic(tr, FEATURES, "TARGET", s["C"], (s["w0"], 1.0 - s["w0"]))
        return md.f1_class1(held.select("TARGET", md.logistic_probability(m, FEATURES).alias("P")))

    means = md.cross_validate(scaled, settings, fit_score, folds)
    means = spark.createDataFrame(
        [(float(s["C"]), float(s["w0"]), float(v)) for s, v in zip(settings, means)], "C double, CLASS0_WEIGHT double, MEAN_F1 double"
    )
    ranked = means.withColumn(
        "RANK", F.row_number().over(Window.orderBy(F.col("MEAN_F1").desc(), "C", "CLASS0_WEIGHT")).cast("int")
    )
    best = ranked.filter(F.col("RANK") == 1).first()
    model = md.fit_logistic(scaled, FEATURES, "TARGET", best["C"], (best["CLASS0_WEIGHT"], 1.0 - best["CLASS0_WEIGHT"]))
    md.save_logistic(spark, model, scaler, FEATURES, table)
    scaled.unpersist()
    return ranked


def grid_search(spark: SparkSession, source_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Exhaustive 5-fold grid search of the boosted-trees rival over depth and rounds, scored by class-1 recall.

    One fit per (depth, fold) with the largest round count; the smaller
    round counts are its leading trees, scored in the same pass.
    """
    _, train = _training_folds(spark, source_dir, folds, seed)
    train = train.persist()
    depths = sorted({d for d, _ in BOOSTED_GRID})
    rounds = sorted({r for _, r in BOOSTED_GRID})

    def fit_score(tr: DataFrame, held: DataFrame, s: dict) -> dict[int, float]:
        m = md.fit_boosted_trees(tr, FEATURES, "TARGET", s["depth"], max(rounds))
        return md.staged_recall(m, held, rounds)

    tasks = [(d, f) for d in depths for f in range(folds)]

    def run(task):
        d, f = task
        return d, fit_score(train.filter(F.col("FOLD") != f), train.filter(F.col("FOLD") == f), {"depth": d})

    from concurrent.futures import ThreadPoolExecutor

    per_setting: dict[tuple[int, int], list[float]] = {}
    with ThreadPoolExecutor(max_workers=4) as pool:
        for d, recalls in pool.map(run, tasks):
            for r, v in recalls.items():
                per_setting.setdefault((d, r), []).append(v)
    table = spark.createDataFrame(
        [(d, r, float(sum(v) / len(v))) for (d, r), v in sorted(per_setting.items())],
        "MAX_DEPTH int, ROUNDS int, MEAN_RECALL double",
    )
    ranked = table.withColumn(
        "RANK", F.row_number().over(Window.orderBy(F.col("MEAN_RECALL").desc(), "MAX_DEPTH", "ROUNDS")).cast("int")
    )
    best = ranked.filter(F.col("RANK") == 1).first()
    model = md.fit_boosted_trees(train, FEATURES, "TARGET", best["MAX_DEPTH"], best["ROUNDS"])
    save_mllib(model, run_path(spark, "boosted_search_best"))
    train.unpersist()
    return ranked


# ------------------------------------------------------- production training
EXTRA_TREES_SPACE = {
    "n_estimators": (100, 120, 140),
    "max_depth": (5, 10, 15),
    "min_samples_split": (2, 6, 10, 14, 18),
    "min_samples_leaf": (2, 4, 6, 8, 10),
    "max_features": (0.5, 0.1, "sqrt"),
    "min_impurity_decrease": (0.1, 1e-5),
}


def draw_settings(space: dict, n_iter: int, seed: int) -> list[et.ExtraTreesParams]:
    """``n_iter`` distinct settings drawn uniformly from the grid ``space``."""
    names = list(space)
    sizes = [len(space[n]) for n in names]
    total = int(np.prod(sizes))
    picks = np.random.default_rng(seed).choice(total, size=min(n_iter, total), replace=False)
    out = []
    for flat in picks:
        idx, rest = [], int(flat)
        for size in reversed(sizes):
            idx.append(rest % size)
            rest //= size
        idx.reverse()
        values = {n: space[n][i] for n, i in zip(names, idx)}
        out.append(et.ExtraTreesParams(**{**PRODUCTION_PARAMS.as_dict(), **values}))
    return out


def _fold_log_loss(rows: DataFrame, models: list[ForestModel], n_settings: int, folds: int) -> list[float]:
    """Mean held-out log loss per setting; models are setting-major, fold-minor. One scoring pass."""
    cols = [F.col(f"`{c}`").cast("double") for c in FEATURES]
    shipped = rows.sparkSession.sparkContext.broadcast([[list(vars(t).values()) for t in m.trees] for m in models])

    built: dict = {}

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def held_out(*cs: pd.Series) -> pd.Series:
        fold = cs[0].to_numpy(dtype="int64")
        X = np.column_stack([c.to_numpy(dtype="float64") for c in cs[1:]])
        forests = built.get("forests")
        if forests is None:
            forests = built["forests"] = [ForestModel([Tree(*arrays) for arrays in trees]) for trees in shipped.value]
        out = np.zeros((len(fold), n_settings))
        for s in range(n_settings):
            for f in range(folds):
                m = fold == f
                if m.any():
                    out[m, s] = forests[s * folds + f].predict_numpy(X[m])
        return pd.Series(list(out))

    scored = rows.select("TARGET", held_out(F.col("FOLD"), *cols).alias("_p"))
    eps = 1e-15
    aggs = []
    for s in range(n_settings):
        p = F.least(F.greatest(F.col("_p")[s], F.lit(eps)), F.lit(1 - eps))
        y = F.col("TARGET").cast("double")
        aggs.append(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias(f"s{s}"))
    r = scored.agg(*aggs).first()
    return [float(r[f"s{s}"]) for s in range(n_settings)]


def train_model(
    spark: SparkSession, source_dir: str, n_iter: int = 10, folds: int = 3, seed: int = 42, table: str = "extra_trees_tuned_model"
) -> DataFrame:
    """Tune, fit, report on and save the production extra-trees model.

    Ten settings are drawn from the search space and scored by 3-fold
    cross-validated log loss; all 30 fold forests grow in the same passes.
    The best setting is refitted on all training rows, reported on train and
    hold-out rows, and saved as ``table`` with its feature order and its own decile
    edges: percentiles 10 to 90 of training P, and 0 and 1 as the outer ones.
    """
    rows, train = _training_folds(spark, source_dir, folds, seed)
    train = train.persist()
    settings = draw_settings(EXTRA_TREES_SPACE, n_iter, seed)
    keys = [c for c in train.columns if c != "FOLD"]
    fold_models = et.fit_extra_trees_many(train, settings, FEATURES, "TARGET", keys, fold="FOLD", folds=range(folds))
    losses = _fold_log_loss(train, fold_models, len(settings), folds)
    best = settings[int(np.argmin(losses))]
    log.info("search log loss by setting: %s", [(s.as_dict(), round(v, 5)) for s, v in zip(settings, losses)])
    model = et.fit_extra_trees(train.drop("FOLD"), best, FEATURES, "TARGET", keys)
    train.unpersist()
    scored = rows.select(*IDS, "IS_TEST", "TARGET", model.probability(rows).alias("P"))
    model.save(spark, table)  # before its edges, so that no later step can lose a finished fit
    # Later rows may score outside the range of the training rows. A decile between equal edges stays empty.
    stored = stage(scored, "train_model_scores")
    edges = [0.0, *data_edges(stored.filter(~F.col("IS_TEST")), "P", repeated=True)[1:-1], 1.0]
    model.edges = tuple(edges)
    model.save(spark, table)
    _report_training(stored, model)
    return stored.select(*IDS, "IS_TEST", "P", fixed_decile("P", edges).alias("DECILE"))


def _report_training(scored: DataFrame, model: ForestModel) -> None:
    """Log precision, recall, F1, confusion counts, AUC and importances on train and test rows."""
    split = scored.withColumn("COHORT", F.when(F.col("IS_TEST"), "test").otherwise("train")).withColumn(
        "PREDICTED", predicted_class("P")
    )
    for r in ev.classification_report(split, by=["COHORT"]).collect():
        log.info("report %s", r.asDict())
    for r in split.groupBy("COHORT", "TARGET", "PREDICTED").count().collect():
        log.info("confusion %s", r.asDict())
    for r in ev.roc_auc(split).collect():
        log.info("auc %s", r.asDict())
    log.info("roc points on test rows: %s", ev.roc_curve(split.filter(F.col("IS_TEST"))).count())
    log.info("importances %s", dict(zip(model.features, np.round(et.importances(model), 4))))


def compare_models_out_of_time(
    spark: SparkSession,
    source_dir: str,
    train_cohorts: tuple[str, ...] = ("2021-03", "2021-04", "2021-05"),
    valid_cohort: str = "2021-06",
) -> DataFrame:
    """Fit extra trees, logistic and boosted trees on earlier cohorts; compare them on a later one."""
    rows = preprocess(labelled(read_extract(spark, source_dir)))
    train = rows.filter(F.col("COHORT").isin(*train_cohorts))
    valid = rows.filter(F.col("COHORT") == valid_cohort)
    keys = list(rows.columns)
    trees = et.fit_extra_trees(train, PRODUCTION_PARAMS, FEATURES, "TARGET", keys)
    parts = [valid.select("TARGET", trees.probability(valid).alias("P")).withColumn("MODEL", F.lit("extra_trees"))]
    keep = ("TARGET",)
    scaler = sel.robust_scaler(train, FEATURES)
    logit = md.fit_logistic(sel.robust_scale(train, FEATURES, scaler, keep=keep), FEATURES, "TARGET", 1.0)
    scaled_valid = sel.robust_scale(valid, FEATURES, scaler, keep=keep)
    parts.append(
        scaled_valid.select("TARGET", md.logistic_probability(logit, FEATURES).alias("P")).withColumn("MODEL", F.lit("logistic"))
    )
    gbt = md.fit_boosted_trees(train, FEATURES, "TARGET", 5, 100)
    parts.append(md.class1_probability(gbt, md.assemble(valid)).select("TARGET", "P").withColumn("MODEL", F.lit("boosted")))
    scored = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("PREDICTED", predicted_class("P"))
    scored = stage(scored, "model_comparison")
    metrics = ev.score_metrics(scored, by=["MODEL"])
    auc = ev.roc_auc(scored, by="MODEL").filter(F.col("MODEL") != "ALL").select("MODEL", "AUC")
    return metrics.join(auc, "MODEL").select("MODEL", "ROWS", "AUC", "ACCURACY", "PRECISION", "RECALL", "F1")
