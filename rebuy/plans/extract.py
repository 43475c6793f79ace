"""Jobs over a delivered feature extract: cleaning, recoding, projection, preview."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rebuy.constants import MODEL_FEATURES
from rebuy.functions.cleaning import preprocess, replace_sentinel, select_features
from rebuy.functions.columns import range_label
from rebuy.sources.sinks import replace_table
from rebuy.sources.tables import read_source

log = logging.getLogger(__name__)

EXTRACT = "cohort_extract"


def read_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, EXTRACT)


def labelled(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Rows whose label is known."""
    return df.filter(F.col(label).isNotNull())


def clean_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract cleaned for modelling (lazy, no output written)."""
    return preprocess(read_extract(spark, source_dir))


def preprocess_features(spark: SparkSession, source_dir: str, table: str = "clean_extract") -> DataFrame:
    """Clean the extract, store it, and report how many money values were clamped.

    The clamp counts are collected by an ``Observation`` during the write
    itself, so reporting costs no extra pass.
    """
    report = Observation("clamped")
    stored = replace_table(preprocess(read_extract(spark, source_dir), report), table)
    log.info("clamped negative values: %s", report.get)
    return stored


def replace_recency_sentinel(spark: SparkSession, source_dir: str) -> DataFrame:
    """RECENCY_6M of 0 (unknown) becomes 366 days; identifying columns kept."""
    df = read_extract(spark, source_dir).select("CUSTOMER_ID", "COHORT", "PREVIOUS_PURCHASE", "RECENCY_6M")
    return replace_sentinel(df, "RECENCY_6M", 0, 366)


#: Days since the purchase before, by how easily such customers come back; a later range wins.
RECENCY_RANGES = ((0, 30, "Easy", False, False), (30, 60, "Medium", True, True))


def label_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extract row with the name of its recency range; unknown and longer recencies are 'Unknown'."""
    rows = read_extract(spark, source_dir)
    return rows.select("CUSTOMER_ID", "COHORT", "PREVIOUS_PURCHASE", "RECENCY_6M", range_label("RECENCY_6M", RECENCY_RANGES).alias("P_TYPE"))


def select_model_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 14 model features in their fixed order, as delivered; fails naming any missing one."""
    return select_features(read_extract(spark, source_dir), MODEL_FEATURES)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows, in a repeatable order when ``order_by`` is given (a top-n sort, not a full one)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """First rows of the extract by customer, cohort and purchase day."""
    df = read_extract(spark, source_dir).select(
        "CUSTOMER_ID", "COHORT", "PREVIOUS_PURCHASE", "SALES_6M", "FREQUENCY_6M", "TARGET"
    )
    return preview(df, n, ["CUSTOMER_ID", "COHORT", "PREVIOUS_PURCHASE"])
