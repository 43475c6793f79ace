"""Jobs that evaluate the frozen forest on the delivered, labelled extract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions.cleaning import preprocess, rename_columns, resolve_columns, union_cohorts
from rebuy.functions.columns import fixed_decile
from rebuy.operators import evaluation as ev
from rebuy.operators.forest import ForestModel
from rebuy.operators.scoring import compare_models, predict_class
from rebuy.plans.extract import labelled, read_extract
from rebuy.plans.scoring import load_forest
from rebuy.sources.sinks import stage

IDS = ("CUSTOMER_ID", "COHORT", "PREVIOUS_PURCHASE")


def scored_extract(spark: SparkSession, source_dir: str, labelled_only: bool = False) -> DataFrame:
    """The extract cleaned, scored by the frozen forest, with P, P0, PREDICTED and DECILE."""
    model = load_forest(spark, source_dir)
    rows = read_extract(spark, source_dir)
    if labelled_only:
        rows = labelled(rows)
    scored = predict_class(preprocess(rows), model)
    return scored.withColumn("DECILE", fixed_decile("P", model.edges))


def predict_class_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted class and both class probabilities beside every extract row."""
    s = scored_extract(spark, source_dir)
    return s.select(*IDS, "TARGET", "P", "P0", "PREDICTED")


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.confusion_matrix(scored_extract(spark, source_dir, True))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.classification_report(scored_extract(spark, source_dir, True))


def score_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.score_metrics(scored_extract(spark, source_dir, True))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.roc_curve(scored_extract(spark, source_dir, True))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.roc_auc(scored_extract(spark, source_dir, True))


def validate_out_of_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classification report of the frozen forest per labelled cohort."""
    return ev.classification_report(scored_extract(spark, source_dir, True), by=["COHORT"])


def validate_models_out_of_time(
    deliveries: Sequence[DataFrame], models: Mapping[str, ForestModel], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Classification report of several frozen models per labelled cohort of stacked deliveries.

    ``renames`` gives the model's name of columns that some deliveries call
    otherwise. Every delivery must have all features that a model needs; the
    error names the missing ones. Rows are cleaned as for scoring, after their
    columns have the names that the cleaning rules go by.
    """
    needed = list(dict.fromkeys(f for model in models.values() for f in model.with_used_features().features))
    for delivery in deliveries:
        resolve_columns(rename_columns(delivery, renames or {}), needed)
    rows = preprocess(labelled(union_cohorts(deliveries, renames)))
    return ev.classification_report(compare_models(rows, models), by=["COHORT", "MODEL"])


def class_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.class_mix(scored_extract(spark, source_dir, True))


def probability_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.probability_bands(scored_extract(spark, source_dir))


def threshold_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.threshold_audit(scored_extract(spark, source_dir, True), ev.default_threshold_conditions())


def cohort_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.cohort_capture(scored_extract(spark, source_dir))


def decile_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.decile_lift(scored_extract(spark, source_dir, True))


def decile_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.decile_distribution(scored_extract(spark, source_dir))


def score_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from rebuy.operators.scoring import score_summary as summary

    return summary(scored_extract(spark, source_dir))


def quantile_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.quantile_edges(scored_extract(spark, source_dir))


def approx_quantile_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.approx_quantile_edges(scored_extract(spark, source_dir))


def quantile_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = scored_extract(spark, source_dir).select(*IDS, "P")
    return ev.quantile_decile(s).select(*IDS, "P", "DECILE")


def approx_decile_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.approx_decile_distribution(scored_extract(spark, source_dir))


def top_customers_by_score(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-scoring extract rows for a campaign, ranked."""
    s = scored_extract(spark, source_dir).select(*IDS, "P")
    top = ev.rank_by_score(s, "P", list(IDS), k)
    return top.select("RANK", *IDS, "P")


def backtest_forest_by_month(spark: SparkSession, source_dir: str, as_of: str = "2021-09-30") -> DataFrame:
    """Back-test the frozen forest on point-in-time rows built from raw sales.

    Every qualifying purchase day with full follow-up becomes a labelled row
    (features as of that day, label looking strictly after it); rows are
    cleaned and scored like the nightly job. Per anchor month: rows, observed
    repurchase rate, mean score, and AUC with ties counting one half. A drop
    in AUC or a gap between rate and mean score flags drift of the model
    against the current feature pipeline. Rows are built and scored once;
    all figures come from the stored scores.
    """
    from rebuy.plans.features import build_training_table, load_sources

    model = load_forest(spark, source_dir)
    rows = build_training_table(load_sources(spark, source_dir), as_of)
    month = F.date_format("PREVIOUS_PURCHASE", "yyyy-MM").alias("ANCHOR_MONTH")
    scored = stage(predict_class(preprocess(rows), model).select(month, "TARGET", "P"), "backtest_scores")
    summary = scored.groupBy("ANCHOR_MONTH").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.avg(F.col("TARGET").cast("double")).alias("REPURCHASE_RATE"),
        F.avg("P").alias("MEAN_P"),
    )
    auc = ev.roc_auc(scored, by="ANCHOR_MONTH", overall=None).select("ANCHOR_MONTH", "AUC")
    return summary.join(auc, "ANCHOR_MONTH", "left").select("ANCHOR_MONTH", "ROWS", "REPURCHASE_RATE", "MEAN_P", "AUC")
