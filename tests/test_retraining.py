"""Retraining from raw sales, and the choice between the new and the frozen model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rebuy.operators.forest import ForestModel
from rebuy.plans.features import build_training_table, load_sources
from rebuy.plans.retraining import model_aucs, retrain_from_sales
from tests.conftest import table_dir


def test_aucs_of_both_models(spark):
    rows = [(1, 0.9, 0.1), (0, 0.2, 0.8), (1, 0.7, 0.9), (0, 0.1, None)]
    scored = spark.createDataFrame(rows, "TARGET int, P double, FROZEN_P double")
    assert model_aucs(scored) == pytest.approx({"P": 1.0, "FROZEN_P": 0.5})
    assert model_aucs(scored.filter("TARGET = 1")) == {"P": None, "FROZEN_P": None}


def test_a_better_model_goes_into_production(spark):
    folder = table_dir("sf0.01")
    scored = retrain_from_sales(spark, folder, table="retrained_in_test", production="production_in_test")
    later = build_training_table(load_sources(spark, folder)).filter("PREVIOUS_PURCHASE >= DATE '2021-04-01'")
    assert scored.count() == later.count() >= 1_000
    assert scored.filter(~F.col("P").between(0, 1)).count() == 0
    aucs = model_aucs(scored)
    assert aucs["P"] >= 0.78
    assert spark.catalog.tableExists("production_in_test") == (aucs["P"] > aucs["FROZEN_P"])
    saved = ForestModel.load(spark, "retrained_in_test")
    assert len(saved.edges) == 11 and list(saved.edges) == sorted(saved.edges)
