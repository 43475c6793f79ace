"""Profiling, feature-screening and sampling jobs over the delivered extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.constants import MODEL_FEATURES
from rebuy.functions.cleaning import preprocess
from rebuy.operators import profiling as pr
from rebuy.operators import sampling as sm
from rebuy.operators import selection as sel
from rebuy.plans.extract import labelled, read_extract

FEATURES = list(MODEL_FEATURES)
IDS = ("CUSTOMER_ID", "COHORT", "PREVIOUS_PURCHASE")
KEYS = ("CUSTOMER_ID", "ADDRESS_ID")


def _clean_labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    return preprocess(labelled(read_extract(spark, source_dir)))


def describe_columns(spark: SparkSession, source_dir: str, approximate: bool = False) -> DataFrame:
    """Summary statistics of every numeric extract column except the two ids, as delivered."""
    df = read_extract(spark, source_dir)
    return pr.describe_columns(df, pr.numeric_columns(df, KEYS), approximate)


def approx_describe_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``describe_columns`` with sketch quartiles, for very large extracts."""
    return describe_columns(spark, source_dir, approximate=True)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.null_profile(read_extract(spark, source_dir))


def column_kinds(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.column_kinds(read_extract(spark, source_dir), KEYS)


def histogram(spark: SparkSession, source_dir: str, bins: int = 50) -> DataFrame:
    return pr.histogram(read_extract(spark, source_dir), FEATURES, bins)


def corr_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.corr_matrix(read_extract(spark, source_dir), FEATURES)


def target_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.target_correlation(labelled(read_extract(spark, source_dir)), FEATURES)


def feature_drift_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.feature_drift(read_extract(spark, source_dir), FEATURES)


def chi2_select(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return sel.chi2_select(_clean_labelled(spark, source_dir), FEATURES, k=k)


def anova_select(spark: SparkSession, source_dir: str, k: int = 6) -> DataFrame:
    return sel.anova_select(_clean_labelled(spark, source_dir), FEATURES, k=k)


def vif(spark: SparkSession, source_dir: str) -> DataFrame:
    return sel.vif(spark, preprocess(read_extract(spark, source_dir)), FEATURES)


def univariate_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return sel.univariate_auc(_clean_labelled(spark, source_dir), FEATURES)


def ols_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sel.ols_summary(spark, _clean_labelled(spark, source_dir), FEATURES)


def robust_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 14 features scaled by median and IQR of all cleaned extract rows."""
    df = preprocess(read_extract(spark, source_dir))
    return sel.robust_scale(df, FEATURES, sel.robust_scaler(df, FEATURES), keep=IDS)


def feature_screening_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kind, chi-squared, ANOVA F, label correlation, single-feature AUC and VIF per model feature."""
    lab = _clean_labelled(spark, source_dir)
    kinds = sel.candidate_kinds(lab, FEATURES)
    chi2 = sel.chi2_scores(lab, FEATURES)
    anova = sel.anova_f(lab, FEATURES)
    corr = pr.target_correlation(lab, FEATURES).select("FEATURE", F.col("R").alias("TARGET_R"))
    auc = sel.univariate_auc(lab, FEATURES).select("FEATURE", "AUC")
    vifs = sel.vif(spark, preprocess(read_extract(spark, source_dir)), FEATURES)
    out = kinds.join(chi2, "FEATURE", "left").join(anova, "FEATURE", "left").join(corr, "FEATURE", "left")
    out = out.join(auc, "FEATURE", "left").join(vifs, "FEATURE", "left")
    return out.select(
        "FEATURE",
        "KIND",
        F.when(F.col("KIND") == "Categorical", F.col("CHI2")).cast("double").alias("CHI2"),
        F.when(F.col("KIND") == "Continuous", F.col("F")).cast("double").alias("ANOVA_F"),
        F.col("TARGET_R").cast("double"),
        F.col("AUC").cast("double"),
        F.col("VIF").cast("double"),
    )


def sample_rows(spark: SparkSession, source_dir: str, n: int = 20_000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of ``n`` labelled extract rows, without replacement."""
    df = labelled(read_extract(spark, source_dir))
    return sm.sample_rows(df, n, seed).select(*IDS, "TARGET")


def sample_fraction(spark: SparkSession, source_dir: str, fraction: float = 0.4, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly ``fraction`` of all extract rows, for clustering and costly diagnostics."""
    return sm.sample_fraction(read_extract(spark, source_dir), fraction, seed).select(*IDS, "TARGET")


def train_test_split(spark: SparkSession, source_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    df = labelled(read_extract(spark, source_dir)).select(*IDS, "TARGET")
    return sm.train_test_split(df, "CUSTOMER_ID", test_size, seed)


def stratified_folds(spark: SparkSession, source_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    df = labelled(read_extract(spark, source_dir))
    folded = sm.stratified_folds(df, "TARGET", k, seed)
    return folded.select(*IDS, "TARGET", "FOLD")


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.class_weights(labelled(read_extract(spark, source_dir)))


DBSCAN_COLUMNS = ("FREQUENCY_6M", "PH_PFREQ90D", "NUM_PRODUCT_GROUPS")


def dbscan(spark: SparkSession, source_dir: str, eps: float = 1.0, min_samples: int = 5) -> DataFrame:
    """Density clusters of customers on frequency, promo frequency and product breadth."""
    from rebuy.operators.clustering import dbscan as cluster

    rows = preprocess(read_extract(spark, source_dir))
    return cluster(rows, DBSCAN_COLUMNS, eps, min_samples)
