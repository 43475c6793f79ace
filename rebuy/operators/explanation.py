"""Exact Shapley values of forest scores: what each feature adds to a row's probability.

With only some features known, a tree's expected score follows the row at splits
on known features and averages both sides, by their training weight, at the others.
That is a sum over leaves, and each leaf's part is a product with one factor for each
feature on its path: whether the row meets the path's conditions on it if it is known,
and the share of the weight that does if not. The average over all orders of the features
then is an integral over one variable, of a polynomial that Gauss-Legendre
points sum exactly. So the cost grows with leaves and depth, not with sets of features.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.cleaning import resolve_columns
from rebuy.operators.forest import ForestModel, Tree

# Runs inside Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows explained at a time; bounds the memory of the factors.
ROWS = 2_000


def _leaves(tree: Tree, n_features: int) -> list[tuple[int, float, dict[int, tuple[float, float, float]]]]:
    """(leaf, share, {feature: (low, high, weight share)}) for the leaves that rows with unknown features can reach.

    A row meets the conditions on a feature if its value is above ``low`` and at most ``high``.
    """
    order, below = [0], np.nan_to_num(np.where(np.isnan(tree.leaf_value()), 0.0, tree.weight0 + tree.weight1))
    for node in order:
        if tree.left[node] >= 0:
            order += [int(tree.left[node]), int(tree.right[node])]
    for node in reversed(order):
        if tree.left[node] >= 0:
            below[node] = below[tree.left[node]] + below[tree.right[node]]
    found, open_nodes = [], [(0, {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if tree.left[node] < 0:
            found.append((node, float(np.nan_to_num(tree.leaf_value()[node])), path))
            continue
        left, right, feature, at = int(tree.left[node]), int(tree.right[node]), int(tree.feature[node]), float(tree.threshold[node])
        if feature >= n_features:  # a split without a feature sends every row right
            open_nodes.append((right, path))
            continue
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        part = lambda child: share * below[child] / below[node] if below[node] > 0 else 0.0
        open_nodes.append((left, {**path, feature: (low, min(high, at), part(left))}))
        open_nodes.append((right, {**path, feature: (max(low, at), high, part(right))}))
    return found


def shapley_values(model: ForestModel, X: np.ndarray) -> np.ndarray:
    """The score without any feature, then what each feature adds to it, for every row of ``X``.

    As in the score, trees count for a row if its leaf has a class share; NaN where none does.
    """
    n = len(model.features)
    at, weight = np.polynomial.legendre.leggauss(n // 2 + 1)
    at, weight = (at[:, None] + 1) / 2, weight / 2
    total, counted = np.zeros((len(X), n + 1)), np.zeros(len(X))
    padded = np.column_stack([X, np.full(len(X), np.nan)])
    for tree in model.trees:
        values = np.zeros((len(X), n + 1))
        for _, share, path in _leaves(tree, n):
            if not share:
                continue
            unknown = np.array([w for _, _, w in path.values()])
            values[:, 0] += share * unknown.prod()
            if not path:
                continue
            # A missing value goes right, so it is above every threshold.
            met = np.array([~(X[:, f] <= low) & ((X[:, f] <= high) | (high == np.inf)) for f, (low, high, _) in path.items()])
            factors = unknown[:, None, None] * (1 - at) + met[:, None, :] * at
            none = np.ones((1, *factors.shape[1:]))
            before = np.concatenate([none, np.cumprod(factors[:-1], axis=0)])
            after = np.concatenate([np.cumprod(factors[:0:-1], axis=0)[::-1], none])
            others = np.einsum("q,fqr->fr", weight, before * after)
            values[:, [f + 1 for f in path]] += (share * (met - unknown[:, None]) * others).T
        defined = ~np.isnan(tree.leaf_value()[tree.apply(padded)])
        total += values * defined[:, None]
        counted += defined
    return np.where(counted[:, None] > 0, total / np.maximum(counted, 1)[:, None], np.nan)


def explain(df: DataFrame, model: ForestModel, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, P, BASE and one column per model feature; P is the sum of BASE and the features' columns."""
    names = resolve_columns(df, model.features)
    shipped = df.sparkSession.sparkContext.broadcast(model.to_pandas())
    features, built = model.features, {}

    @F.pandas_udf("array<double>")
    def parts(*columns: pd.Series) -> pd.Series:
        if not built:
            built["model"] = ForestModel.from_pandas(shipped.value, features)
        X = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in columns])
        pieces = [shapley_values(built["model"], X[i : i + ROWS]) for i in range(0, len(X), ROWS)]
        return pd.Series([row for piece in pieces for row in piece], dtype=object)

    values = parts(*[F.col(f"`{names[f]}`").cast("double") for f in features])
    explained = df.select(*keep, model.probability(df).alias("P"), values.alias("_parts"))
    known = lambda i: F.when(F.col("P").isNotNull() & ~F.isnan("P"), F.col("_parts")[i])
    return explained.select(*keep, "P", *[known(i).alias(name) for i, name in enumerate(("BASE", *features))])
