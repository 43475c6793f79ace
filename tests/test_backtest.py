"""The monthly back-test of the forest against a plain computation, and how often it builds its rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rebuy.functions.cleaning import preprocess
from rebuy.operators.scoring import predict_class
from rebuy.plans import evaluation
from rebuy.plans.features import build_training_table, load_sources
from rebuy.plans.scoring import load_forest
from tests.conftest import table_dir


def test_months_are_summed_from_rows_that_are_built_once(spark):
    folder = table_dir("sf0.001")
    backtest = evaluation.backtest_forest_by_month(spark, folder)
    # Only stored scores are read from here on, not the sales.
    assert not [f for f in backtest.inputFiles() if "transactions" in f]
    found = {r["ANCHOR_MONTH"]: tuple(r)[1:] for r in backtest.collect()}
    rows = predict_class(preprocess(build_training_table(load_sources(spark, folder))), load_forest(spark, folder))
    scored = rows.select(F.date_format("PREVIOUS_PURCHASE", "yyyy-MM").alias("month"), "TARGET", "P").toPandas()
    assert set(found) == set(scored["month"])
    for month, part in scored.groupby("month"):
        bought, left = (part.loc[part["TARGET"] == t, "P"].to_numpy() for t in (1, 0))
        wins = (bought[:, None] > left).sum() + (bought[:, None] == left).sum() / 2
        auc = wins / (len(bought) * len(left)) if len(bought) and len(left) else None
        assert found[month] == pytest.approx((len(part), part["TARGET"].mean(), part["P"].mean(), auc))
