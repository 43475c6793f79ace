"""Retraining of the production model from raw sales, tested on purchases after the training day."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.constants import DEFAULT_AS_OF
from rebuy.functions.cleaning import preprocess
from rebuy.operators.evaluation import data_edges, roc_auc
from rebuy.operators.extra_trees import fit_extra_trees
from rebuy.plans.features import as_date, build_training_table, load_sources
from rebuy.plans.scoring import load_forest
from rebuy.plans.training import FEATURES, PRODUCTION_PARAMS
from rebuy.sources.sinks import stage

log = logging.getLogger(__name__)


def model_aucs(scored: DataFrame) -> dict[str, float | None]:
    """AUC of the new (``P``) and the frozen model (``FROZEN_P``); None where a class is absent."""
    both = F.explode(F.array(*[F.struct(F.lit(c).alias("MODEL"), F.col(c).alias("SCORE")) for c in ("P", "FROZEN_P")]))
    long = scored.select("TARGET", both.alias("s")).select("TARGET", "s.*").filter(F.col("SCORE").isNotNull())
    found = {r["MODEL"]: r["AUC"] for r in roc_auc(long, p="SCORE", by="MODEL").collect()}
    return {c: found.get(c) for c in ("P", "FROZEN_P")}


def retrain_from_sales(
    spark: SparkSession,
    source_dir: str,
    train_as_of: dt.date | str = dt.date(2021, 3, 31),
    as_of: dt.date | str = DEFAULT_AS_OF,
    table: str = "retrained_model",
    production: str = "production_model",
) -> DataFrame:
    """Fit the production classifier on purchases known at ``train_as_of`` and score the later ones with it and the frozen forest.

    The model is saved as ``table`` with its feature order and its own decile
    edges. It also replaces ``production`` if its AUC on the later purchases is higher than the frozen one's.
    """
    tables, frozen = load_sources(spark, source_dir), load_forest(spark, source_dir)
    train = stage(preprocess(build_training_table(tables, train_as_of)), "retraining_rows")
    model = fit_extra_trees(train, PRODUCTION_PARAMS, FEATURES, "TARGET", train.columns)
    known = stage(train.select(model.probability(train).alias("P")), "retraining_known_scores")
    # Later rows may score outside the range of the training rows.
    model.edges = (0.0, *data_edges(known, "P", repeated=True)[1:-1], 1.0)
    model.save(spark, table)
    later = build_training_table(tables, as_of).filter(F.col("PREVIOUS_PURCHASE") > F.lit(as_date(train_as_of)))
    later = preprocess(later)
    scores = (model.probability(later).alias("P"), frozen.probability(later).alias("FROZEN_P"))
    scored = stage(later.select("CUSTOMER_ID", "PREVIOUS_PURCHASE", F.col("TARGET").cast("int").alias("TARGET"), *scores), "retraining_scores")
    aucs = model_aucs(scored)
    log.info("AUC on purchases after %s: new %s, frozen %s", train_as_of, aucs["P"], aucs["FROZEN_P"])
    if aucs["P"] is not None and (aucs["FROZEN_P"] is None or aucs["P"] > aucs["FROZEN_P"]):
        model.save(spark, production)
    return scored
