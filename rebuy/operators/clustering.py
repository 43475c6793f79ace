"""DBSCAN (Ester et al., 1996) as Spark joins and an iterative connected-components job.

1. Repeated points collapse to distinct points with a multiplicity, so dense
   duplicates cost one row.
2. Neighbours come from grid blocking: each point is keyed by its cell of
   side ``eps`` and joined (equi-join) with the points of the 3^d adjacent
   cells, then filtered by the exact distance. This is exact because a
   projection never increases distance.
3. A point is core when the multiplicities of its neighbours (itself
   included) reach ``min_samples``.
4. Core points linked within ``eps`` form clusters: each carries the
   lexicographically smallest point of its component, found by min-label
   propagation with pointer jumping; every round is checkpointed to the
   shared folder so lineage stays short.
5. Clusters are numbered by their smallest core point; a border point joins
   the lowest-numbered cluster among its core neighbours; the rest is noise.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.sources.store import ensure_checkpoint_dir


def _key(cols: Sequence[str], prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols])


def neighbour_pairs(points: DataFrame, cols: Sequence[str], eps: float) -> DataFrame:
    """(a, b, b_rows) for every ordered pair of distinct points within ``eps``, self pairs included."""
    d = len(cols)
    cell = [F.floor(F.col(c) / F.lit(float(eps))).cast("long") for c in cols]
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=d)]
    left = points.select(
        _key(cols).alias("a"),
        *[F.col(c).alias(f"a_{c}") for c in cols],
        F.explode(F.array(*[F.array(*[cell[i] + F.lit(o[i]) for i in range(d)]) for o in offsets])).alias("cell"),
    )
    right = points.select(
        _key(cols).alias("b"),
        *[F.col(c).alias(f"b_{c}") for c in cols],
        F.col("ROWS").alias("b_rows"),
        F.array(*cell).alias("cell"),
    )
    dist2 = sum((F.col(f"a_{c}") - F.col(f"b_{c}")) * (F.col(f"a_{c}") - F.col(f"b_{c}")) for c in cols)
    return left.join(right, "cell").filter(dist2 <= F.lit(float(eps) * float(eps))).select("a", "b", "b_rows")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): smallest node of each component, by min-label propagation and pointer jumping."""
    ensure_checkpoint_dir(nodes.sparkSession)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        pulled = edges.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "label")
        step = labels.unionByName(pulled).groupBy("node").agg(F.min("label").alias("label"))
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = step.join(hop, "label", "left").select("node", F.least("label", F.coalesce("hop", "label")).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels


def dbscan(df: DataFrame, cols: Sequence[str], eps: float = 1.0, min_samples: int = 5) -> DataFrame:
    """One row per distinct point: coordinates, ROWS, CORE and CLUSTER (-1 for noise)."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    points = df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("ROWS"))
    ensure_checkpoint_dir(df.sparkSession)
    pairs = neighbour_pairs(points, cols, eps).checkpoint()
    density = pairs.groupBy("a").agg(F.sum("b_rows").alias("_n"))
    core = density.select(F.col("a").alias("node"), (F.col("_n") >= min_samples).alias("CORE"))
    core_nodes = core.filter("CORE").select("node")
    core_edges = (
        pairs.join(core_nodes.withColumnRenamed("node", "a"), "a", "left_semi")
        .join(core_nodes.withColumnRenamed("node", "b"), "b", "left_semi")
        .filter(F.col("a") != F.col("b"))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )
    labels = connected_components(core_nodes, core_edges)
    # One row per cluster: a cluster-sized table, numbered in order of its smallest point.
    numbers = labels.select("label").distinct().withColumn(
        "CLUSTER", (F.row_number().over(Window.orderBy("label")) - 1).cast("long")
    )
    core_cluster = labels.join(numbers, "label").select("node", "CLUSTER")
    border = (
        pairs.join(core_cluster.withColumnRenamed("node", "b"), "b")
        .groupBy(F.col("a").alias("node"))
        .agg(F.min("CLUSTER").alias("_near"))
    )
    out = (
        core.join(core_cluster, "node", "left")
        .join(border, "node", "left")
        .select(
            *[F.col(f"node.{c}").alias(c) for c in cols],
            "CORE",
            F.when(F.col("CORE"), F.col("CLUSTER")).otherwise(F.coalesce(F.col("_near"), F.lit(-1))).cast("long").alias("CLUSTER"),
        )
    )
    return points.join(out, list(cols)).select(*cols, "ROWS", "CORE", "CLUSTER")
