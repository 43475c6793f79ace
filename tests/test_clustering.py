"""DBSCAN against a brute-force implementation on the odd-rows extract and on made-up points."""

from __future__ import annotations

import numpy as np
import pandas as pd

from rebuy.operators.clustering import dbscan
from rebuy.plans import analysis
from tests.conftest import table_dir


def brute_force(points: np.ndarray, rows: np.ndarray, eps: float, min_samples: int):
    n = len(points)
    dist = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2))
    near = dist <= eps
    core = (near * rows[None, :]).sum(axis=1) >= min_samples
    comp = -np.ones(n, dtype=int)
    order = np.lexsort(points.T[::-1])
    label = 0
    for i in order:
        if not core[i] or comp[i] >= 0:
            continue
        stack, comp[i] = [i], label
        while stack:
            j = stack.pop()
            for k in np.flatnonzero(near[j] & core):
                if comp[k] < 0:
                    comp[k] = label
                    stack.append(k)
        label += 1
    cluster = comp.copy()
    for i in range(n):
        if not core[i]:
            linked = comp[near[i] & core]
            cluster[i] = linked.min() if linked.size else -1
    return core, cluster


def _check(result: pd.DataFrame, cols, eps, min_samples):
    pts = result[list(cols)].to_numpy(float)
    core, cluster = brute_force(pts, result["ROWS"].to_numpy(), eps, min_samples)
    assert (result["CORE"].to_numpy() == core).all()
    assert (result["CLUSTER"].to_numpy() == cluster).all()


def test_dbscan_job_matches_brute_force(spark):
    out = analysis.dbscan(spark, table_dir("odd")).toPandas()
    _check(out, analysis.DBSCAN_COLUMNS, 1.0, 5)
    assert out["CLUSTER"].max() >= 1


def test_dbscan_real_valued_points(spark):
    # Made-up points: two blobs, a bridge-free gap and scattered noise.
    rng = np.random.default_rng(3)
    a = rng.normal(0, 0.3, size=(60, 2))
    b = rng.normal(5, 0.3, size=(60, 2))
    noise = rng.uniform(-3, 8, size=(15, 2))
    df = spark.createDataFrame(pd.DataFrame(np.vstack([a, b, noise, a[:5]]), columns=["x", "y"]))
    out = dbscan(df, ["x", "y"], eps=0.5, min_samples=4).toPandas()
    _check(out, ["x", "y"], 0.5, 4)
