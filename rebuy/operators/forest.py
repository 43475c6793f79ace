"""Tree-ensemble models stored as node tables, and scoring with them.

A forest is a table with one row per node:
``tree, node, feature, threshold, left_child, right_child, weight0, weight1``.
A row goes left when its feature value is ``<= threshold``; a leaf (children
``-1``) scores ``weight1 / (weight0 + weight1)`` and the forest score is the
mean over trees.

The model itself is small and of bounded size (trees x nodes), so it is the
one thing brought to the driver. Small forests score as generated ``CASE``
expressions that run inside whole-stage codegen; large ones score through an
Arrow-batched pandas UDF walking numpy arrays, with the arrays shipped once
per executor as a broadcast variable.
"""

from __future__ import annotations

import sys

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import cloudpickle
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.constants import DECILE_EDGES, MODEL_FEATURES

# Functions defined here run inside Python workers; ship them by value so
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("weight0", T.DoubleType()),
        T.StructField("weight1", T.DoubleType()),
    ]
)

# Up to this many nodes a forest scores as generated CASE expressions.
MAX_EXPRESSION_NODES = 4_000


@dataclass
class Tree:
    """One tree in dense arrays; index 0 is the root."""

    feature: np.ndarray  # int32 index into the model features, -1 at leaves
    threshold: np.ndarray  # float64
    left: np.ndarray  # int32, -1 at leaves
    right: np.ndarray  # int32, -1 at leaves
    weight0: np.ndarray  # float64, class weights at leaves
    weight1: np.ndarray

    @property
    def n_nodes(self) -> int:
        return int(self.left.shape[0])

    def leaf_value(self) -> np.ndarray:
        """Class-1 share at each leaf; NaN where the weights are missing or sum to zero."""
        total = self.weight0 + self.weight1
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(total > 0, self.weight1 / np.where(total > 0, total, 1.0), np.nan)

    def has_undefined_leaves(self) -> bool:
        leaf = self.left < 0
        return bool(np.isnan(self.leaf_value()[leaf]).any())

    def apply(self, X: np.ndarray) -> np.ndarray:
        """Index of the leaf each row of ``X`` reaches (NaN goes right)."""
        node = np.zeros(X.shape[0], dtype=np.int64)
        active = np.nonzero(self.left[node] >= 0)[0]
        while active.size:
            nd = node[active]
            go_left = X[active, self.feature[nd]] <= self.threshold[nd]
            node[active] = np.where(go_left, self.left[nd], self.right[nd])
            active = active[self.left[node[active]] >= 0]
        return node


@dataclass
class ForestModel:
    """A fitted forest: trees, the ordered feature list, and its decile edges."""

    trees: list[Tree]
    features: tuple[str, ...] = MODEL_FEATURES
    edges: tuple[float, ...] = DECILE_EDGES
    params: dict = field(default_factory=dict)

    @property
    def n_nodes(self) -> int:
        return sum(t.n_nodes for t in self.trees)

    def with_used_features(self) -> "ForestModel":
        """The same forest with only the features that its splits name, so rows may lack the others."""
        used = sorted({int(f) for t in self.trees for f in t.feature[t.left >= 0] if f < len(self.features)})
        # The number after the last feature stands for a split without one.
        place = np.full(len(self.features) + 2, -1)
        place[used] = np.arange(len(used))
        place[len(self.features)] = len(used)
        trees = [replace(t, feature=place[t.feature]) for t in self.trees]
        return replace(self, trees=trees, features=tuple(self.features[i] for i in used))

    def tree(self, number: int) -> "ForestModel":
        """A forest of one of the trees, counted from 0."""
        return replace(self, trees=[self.trees[number]])

    # ----------------------------------------------------------------- tables
    @classmethod
    def from_pandas(cls, nodes: pd.DataFrame, features: Sequence[str] = MODEL_FEATURES, **kw) -> "ForestModel":
        features = tuple(features)
        index = {f.lower(): i for i, f in enumerate(features)}
        trees = []
        for _, part in nodes.sort_values(["tree", "node"]).groupby("tree", sort=True):
            ids = part["node"].to_numpy()
            pos = {int(n): i for i, n in enumerate(ids)}
            if 0 not in pos:
                raise ValueError("every tree needs a root node 0")
            order = np.array([pos[0]] + [i for i in range(len(ids)) if ids[i] != 0])
            part = part.iloc[order]
            remap = {int(n): i for i, n in enumerate(part["node"].to_numpy())}

            def child(values: pd.Series) -> np.ndarray:
                return np.array([remap.get(int(v), -1) if v is not None and v >= 0 else -1 for v in values], dtype=np.int64)

            left, right = child(part["left_child"]), child(part["right_child"])
            # A split without a feature compares NULL, so its rows always go right;
            # it points at an extra all-missing column after the model features.
            missing = len(features)
            names = [f if isinstance(f, str) else None for f in part["feature"]]
            unknown = sorted({n for n, lf in zip(names, left) if lf >= 0 and n is not None and n.lower() not in index})
            if unknown:
                raise ValueError(f"forest splits on features outside the model: {unknown}")
            feats = np.array(
                [index[n.lower()] if n is not None and lf >= 0 else (missing if lf >= 0 else -1) for n, lf in zip(names, left)],
                dtype=np.int64,
            )
            trees.append(
                Tree(
                    feature=feats,
                    threshold=part["threshold"].astype("float64").fillna(0.0).to_numpy(),
                    left=left,
                    right=right,
                    weight0=part["weight0"].astype("float64").to_numpy(),
                    weight1=part["weight1"].astype("float64").to_numpy(),
                )
            )
        return cls(trees=trees, features=features, **kw)

    @classmethod
    def from_table(cls, nodes: DataFrame, features: Sequence[str] = MODEL_FEATURES, **kw) -> "ForestModel":
        """Load a node table; a model of any size that its growth on the driver allowed loads again."""
        cols = [c.name for c in NODE_SCHEMA.fields]
        return cls.from_pandas(nodes.select(*cols).toPandas(), features, **kw)

    def to_pandas(self) -> pd.DataFrame:
        rows = []
        for t_id, t in enumerate(self.trees):
            leaf = t.left < 0
            rows.append(
                pd.DataFrame(
                    {
                        "tree": t_id,
                        "node": np.arange(t.n_nodes),
                        "feature": [
                            None if lf or f >= len(self.features) else self.features[f] for f, lf in zip(t.feature, leaf)
                        ],
                        "threshold": np.where(leaf, np.nan, t.threshold),
                        "left_child": t.left,
                        "right_child": t.right,
                        "weight0": np.where(leaf, t.weight0, np.nan),
                        "weight1": np.where(leaf, t.weight1, np.nan),
                    }
                )
            )
        out = pd.concat(rows, ignore_index=True)
        for c in ("tree", "node", "left_child", "right_child"):
            out[c] = out[c].astype("int32")
        out["threshold"] = out["threshold"].astype("float64")
        return out

    def to_table(self, spark: SparkSession) -> DataFrame:
        pdf = self.to_pandas().astype(object).where(lambda d: d.notna(), None)
        return spark.createDataFrame(pdf, NODE_SCHEMA)

    # ---------------------------------------------------------------- scoring
    def predict_numpy(self, X: np.ndarray) -> np.ndarray:
        X = np.column_stack([X, np.full(X.shape[0], np.nan)])
        total = np.zeros(X.shape[0])
        counted = np.zeros(X.shape[0])
        for t in self.trees:
            share = t.leaf_value()[t.apply(X)]
            defined = ~np.isnan(share)
            total += np.where(defined, share, 0.0)
            counted += defined
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(counted > 0, total / np.where(counted > 0, counted, 1.0), np.nan)

    def _tree_expression(self, tree: Tree, cols: Sequence[Column]) -> Column:
        values = tree.leaf_value()

        def build(i: int) -> Column:
            if tree.left[i] < 0:
                return F.lit(None).cast("double") if np.isnan(values[i]) else F.lit(float(values[i]))
            return F.when(cols[tree.feature[i]] <= F.lit(float(tree.threshold[i])), build(int(tree.left[i]))).otherwise(
                build(int(tree.right[i]))
            )

        return build(0)

    def probability(self, df: DataFrame, max_expression_nodes: int = MAX_EXPRESSION_NODES) -> Column:
        """Column of P(class 1) for the rows of ``df``; features resolved case-insensitively."""
        from rebuy.functions.cleaning import resolve_columns

        mapping = resolve_columns(df, self.features)
        cols = [F.col(f"`{mapping[f]}`").cast("double") for f in self.features]
        cols.append(F.lit(None).cast("double"))
        if self.n_nodes <= max_expression_nodes:
            exprs = [self._tree_expression(tree, cols) for tree in self.trees]
            if not any(t.has_undefined_leaves() for t in self.trees):
                total = exprs[0]
                for e in exprs[1:]:
                    total = total + e
                return total / F.lit(float(len(self.trees)))
            # Leaves without a defined share are left out of the mean, as NULLs are.
            shares = F.array(*exprs)
            defined = F.filter(shares, lambda x: x.isNotNull())
            return F.try_divide(F.aggregate(defined, F.lit(0.0), lambda acc, x: acc + x), F.size(defined).cast("double"))
        return self._arrow_probability(df.sparkSession, cols[:-1])

    def _arrow_probability(self, spark: SparkSession, cols: Sequence[Column]) -> Column:
        shipped = spark.sparkContext.broadcast(self.to_pandas())
        features = self.features
        built: dict = {}

        @F.pandas_udf(T.DoubleType())
        def forest_score(*series: pd.Series) -> pd.Series:
            # Built once per task from the broadcast node table, reused for every batch.
            model = built.get("model")
            if model is None:
                model = built["model"] = ForestModel.from_pandas(shipped.value, features)
            X = np.column_stack([s.to_numpy(dtype="float64", na_value=np.nan) for s in series])
            return pd.Series(model.predict_numpy(X))

        return forest_score(*cols)

    # ------------------------------------------------------------- persistence
    def save(self, spark: SparkSession, table: str) -> None:
        """Replace the catalog table ``table`` with this forest's nodes.

        The root of the first tree also carries feature order, decile edges and
        parameters as JSON in ``metadata``.
        """
        from rebuy.sources.sinks import replace_table

        meta = json.dumps({"features": list(self.features), "edges": list(self.edges), "params": self.params})
        first = (F.col("tree") == 0) & (F.col("node") == 0)
        replace_table(self.to_table(spark).withColumn("metadata", F.when(first, F.lit(meta))).coalesce(1), table)

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> "ForestModel":
        """Reload the forest that ``save`` stored; a missing model raises."""
        from rebuy.sources.sinks import open_table

        stored = open_table(spark, table, T.StructType([*NODE_SCHEMA.fields, T.StructField("metadata", T.StringType())]))
        first = stored.filter("metadata IS NOT NULL").first()
        if first is None:
            raise FileNotFoundError(f"no model saved as {table}")
        meta = json.loads(first["metadata"])
        return cls.from_table(stored, meta["features"], edges=tuple(meta["edges"]), params=meta.get("params", {}))


def score_frame(df: DataFrame, model: ForestModel, prob_col: str = "P") -> DataFrame:
    """Append the forest probability as ``prob_col``; one pass, no join."""
    return df.withColumn(prob_col, model.probability(df))
