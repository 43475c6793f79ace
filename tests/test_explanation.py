"""Shapley values of forest scores against their definition, over all sets of features."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rebuy.constants import MODEL_FEATURES
from rebuy.operators.explanation import shapley_values
from rebuy.operators.forest import ForestModel
from rebuy.plans.scoring import explain_scores
from tests.conftest import table_dir

NAMES = ("A", "B", "C", "D")


def _random_tree(rng, tree, depth):
    """A full tree of random splits; some have no feature, and some leaves no weights."""
    rows, inner = [], 2**depth - 1
    for node in range(2 * inner + 1):
        if node < inner:
            feature = None if rng.random() < 0.1 else NAMES[rng.integers(4)]
            rows.append((tree, node, feature, float(rng.integers(5)), 2 * node + 1, 2 * node + 2, None, None))
        else:
            weights = (None, None) if rng.random() < 0.1 else tuple(float(w) for w in rng.integers(0, 4, 2))
            rows.append((tree, node, None, None, -1, -1, *weights))
    return rows


def _expected(nodes, node, row, known):
    """(score, weight) below ``node`` when only the features ``known`` are."""
    _, _, feature, at, left, right, w0, w1 = nodes[node]
    if left < 0:
        weight = (w0 or 0) + (w1 or 0)
        return ((w1 or 0) / weight if weight else 0.0), weight
    a, b = _expected(nodes, left, row, known), _expected(nodes, right, row, known)
    weight = a[1] + b[1]
    if feature is None:
        return b[0], weight
    if feature in known:
        return (a if row[NAMES.index(feature)] <= at else b)[0], weight
    return ((a[0] * a[1] + b[0] * b[1]) / weight if weight else 0.0), weight


def test_values_equal_their_definition():
    rng = np.random.default_rng(5)
    trees = [_random_tree(rng, t, 4) for t in range(6)]
    columns = ["tree", "node", "feature", "threshold", "left_child", "right_child", "weight0", "weight1"]
    model = ForestModel.from_pandas(pd.DataFrame([r for t in trees for r in t], columns=columns), NAMES)
    X = rng.integers(0, 6, (25, 4)).astype(float)
    found, scores = shapley_values(model, X), model.predict_numpy(X)
    for row, values, score in zip(X, found, scores, strict=True):
        counting = [t for i, t in enumerate(trees) if not np.isnan(model.tree(i).predict_numpy(row[None])[0])]
        worth = {s: np.mean([_expected(t, 0, row, s)[0] for t in counting]) for k in range(5) for s in combinations(NAMES, k)}
        assert values[0] == pytest.approx(worth[()])
        assert values.sum() == pytest.approx(score)
        for i, name in enumerate(NAMES):
            joined = lambda s: tuple(n for n in NAMES if n in s or n == name)
            mean = sum(factorial(len(s)) * factorial(3 - len(s)) / 24 * (worth[joined(s)] - worth[s]) for s in worth if name not in s)
            assert values[i + 1] == pytest.approx(mean, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_parts_of_a_score_add_up(spark, folder):
    rows = explain_scores(spark, table_dir(folder))
    assert rows.columns == ["CUSTOMER_ID", "COHORT", "PREVIOUS_PURCHASE", "P", "BASE", *MODEL_FEATURES]
    assert rows.count() == spark.read.parquet(f"{table_dir(folder)}/cohort_extract.parquet").count()
    total = sum((F.col(f) for f in MODEL_FEATURES), F.col("BASE"))
    assert rows.filter(F.abs(total - F.col("P")) > 1e-9).count() == 0
    assert rows.filter(F.col("P").isNull() != total.isNull()).count() == 0
