"""Learners recover a planted signal and are reproducible.

The rows are made up for the test: the label follows a known rule on two of
the model features, with about 10% of labels flipped by a hash of the key.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rebuy.constants import MODEL_FEATURES
from rebuy.operators import evaluation as ev
from rebuy.operators import models as md
from rebuy.plans.training import draw_settings, EXTRA_TREES_SPACE

FEATURES = list(MODEL_FEATURES)


@pytest.fixture(scope="module")
def planted(spark):
    n = 3000
    rng = np.random.default_rng(5)
    cols = {f: rng.integers(0, 12, n).astype(float) for f in FEATURES}
    cols["SALES_6M"] = rng.gamma(2.0, 100.0, n).round()
    cols["CUSTOMER_ID"] = np.arange(n)
    signal = (cols["FREQUENCY_6M"] >= 6) ^ (cols["PH_PFREQ90D"] >= 9)
    flip = (np.arange(n) * 2654435761 % 97) < 10
    cols["TARGET"] = (signal ^ flip).astype(int)
    return spark.createDataFrame(pd.DataFrame(cols)).withColumn("TARGET", F.col("TARGET").cast("int")).persist()


def _auc(df, model):
    scored = df.select("TARGET", model.probability(df).alias("P"))
    return ev.roc_auc(scored, by=None).first()["AUC"]


def test_rivals_learn(planted):
    gbt = md.fit_boosted_trees(planted, FEATURES, "TARGET", 3, 15)
    scored = md.class1_probability(gbt, md.assemble(planted))
    assert ev.roc_auc(scored, by=None).first()["AUC"] > 0.8


def test_search_space_draws_are_distinct():
    drawn = draw_settings(EXTRA_TREES_SPACE, 10, 42)
    assert len({tuple(sorted(d.as_dict().items(), key=str)) for d in drawn}) == 10


def test_logistic_scores_after_an_observation(spark, planted):
    # An observation made earlier in the session must not break scoring of a fitted logistic model.
    from pyspark.sql import Observation

    seen = Observation("rows")
    planted.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    model = md.fit_logistic(planted, FEATURES, "TARGET", 1.0)
    scored = planted.select("TARGET", md.logistic_probability(model, FEATURES).alias("P"))
    assert ev.roc_auc(scored, by=None).first()["AUC"] > 0.5


def test_logistic_is_the_penalised_optimum(planted):
    # Newton's method on C * sum(log loss) + 1/2 |w|^2 (intercept not penalised) gives the same probabilities.
    C = 1.0
    pdf = planted.select(*FEATURES, "TARGET").toPandas()
    X = pdf[FEATURES].to_numpy(float)
    X = (X - X.mean(axis=0)) / X.std(axis=0)
    y = pdf["TARGET"].to_numpy(float)
    scaled = planted.sparkSession.createDataFrame(
        pd.DataFrame(np.column_stack([X, y]), columns=[*FEATURES, "TARGET"])
    ).withColumn("TARGET", F.col("TARGET").cast("int"))
    model = md.fit_logistic(scaled, FEATURES, "TARGET", C)
    got = np.array([r["P"] for r in scaled.select(md.logistic_probability(model, FEATURES).alias("P")).collect()])
    A = np.column_stack([np.ones(len(y)), X])
    beta = np.zeros(A.shape[1])
    penalty = np.eye(A.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-A @ beta))
        grad = C * A.T @ (p - y) + penalty @ beta
        hess = C * (A.T * (p * (1 - p))) @ A + penalty
        beta -= np.linalg.solve(hess, grad)
    want = 1 / (1 + np.exp(-A @ beta))
    assert np.max(np.abs(got - want)) < 1e-4
