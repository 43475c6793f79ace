"""Scoring with a forest: probability, class, deciles and the scores table.

These are stateless projections: no action runs inside them, so they work on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.constants import CLASS_THRESHOLD
from rebuy.functions.cleaning import preprocess, resolve_columns
from rebuy.functions.columns import fixed_decile, predicted_class
from rebuy.operators.forest import ForestModel

ID_COLUMNS: tuple[str, ...] = ("CUSTOMER_ID", "COHORT", "PREVIOUS_PURCHASE")


def predict_proba(df: DataFrame, model: ForestModel, prob_col: str = "P") -> DataFrame:
    """Append P(class 1) as ``prob_col``; fails naming any missing model feature."""
    resolve_columns(df, model.features)
    return df.withColumn(prob_col, model.probability(df))


def predict_class(df: DataFrame, model: ForestModel, threshold: float = CLASS_THRESHOLD) -> DataFrame:
    """Append ``P``, its complement ``P0`` and ``PREDICTED`` (argmax, so 0.5 gives 0) in one pass."""
    scored = predict_proba(df, model)
    return scored.withColumn("P0", F.lit(1.0) - F.col("P")).withColumn("PREDICTED", predicted_class("P", threshold))


def compare_models(df: DataFrame, models: Mapping[str, ForestModel]) -> DataFrame:
    """Every row once per model, with ``MODEL``, ``P`` and ``PREDICTED``; all models score in one pass over the rows.

    A model needs only the features that its own splits name. ``ValueError``
    names every feature that any of them needs and ``df`` lacks.
    """
    models = {name: model.with_used_features() for name, model in models.items()}
    resolve_columns(df, list(dict.fromkeys(f for model in models.values() for f in model.features)))
    scores = F.array(*[F.struct(F.lit(name).alias("MODEL"), model.probability(df).alias("P")) for name, model in models.items()])
    return df.withColumn("_score", F.explode(scores)).select(*[F.col(f"`{c}`") for c in df.columns], "_score.*", predicted_class("_score.P").alias("PREDICTED"))


def score_rows(
    df: DataFrame,
    model: ForestModel,
    edges: Sequence[float] | None = None,
    best: int = 1,
    clean: bool = True,
) -> DataFrame:
    """Clean (optionally), score and bucket: adds ``P`` and ``DECILE`` to every row."""
    rows = preprocess(df) if clean else df
    scored = predict_proba(rows, model)
    return scored.withColumn("DECILE", fixed_decile("P", edges or model.edges, best))


def scores_table(scored: DataFrame) -> DataFrame:
    """The four output columns: id, purchase day at midnight, decile, P."""
    return scored.select(
        F.col("CUSTOMER_ID").cast("long").alias("CUSTOMER_ID"),
        F.col("PREVIOUS_PURCHASE").cast("timestamp_ntz").alias("PREVIOUS_PURCHASE"),
        F.col("DECILE").cast("long").alias("DECILE"),
        F.col("P").cast("double").alias("P"),
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """One row: rows scored, mean P, and rows in deciles 10 and 1 (decile 1 holds the highest P)."""
    return scores.agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.avg("P").alias("MEAN_P"),
        F.count_if(F.col("DECILE") == 10).alias("DECILE_10_ROWS"),
        F.count_if(F.col("DECILE") == 1).alias("DECILE_1_ROWS"),
    )
