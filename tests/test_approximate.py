"""Approximate quantile jobs keep their rank-error promise."""

from __future__ import annotations

from pyspark.sql import functions as F

from rebuy.plans import analysis, evaluation
from tests.conftest import table_dir


def _within_rank_error(values, v, q, n, err=0.01):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (q + err) * n and at_most >= (q - err) * n and v in set(values)


def test_approx_edges_and_deciles(spark):
    folder = table_dir("sf0.01")
    scores = [r["P"] for r in evaluation.scored_extract(spark, folder).select("P").collect()]
    n = len(scores)
    edges = evaluation.approx_quantile_edges(spark, folder).orderBy("Q").collect()
    assert [r["Q"] for r in edges] == list(range(0, 100, 10))
    assert all(_within_rank_error(scores, r["EDGE"], r["Q"] / 100, n) for r in edges)
    assert all(a["EDGE"] <= b["EDGE"] for a, b in zip(edges, edges[1:]))
    deciles = evaluation.approx_decile_distribution(spark, folder).collect()
    assert sum(r["ROWS"] for r in deciles) == n


def test_approx_describe_quartiles(spark):
    folder = table_dir("sf0.01")
    extract = spark.read.parquet(f"{folder}/cohort_extract.parquet")
    rows = {r["COLUMN"]: r for r in analysis.approx_describe_columns(spark, folder).collect()}
    for col in ("SALES_6M", "FREQUENCY_6M", "NUM_PERIODS"):
        values = [r[0] for r in extract.select(F.col(col).cast("double")).collect() if r[0] is not None and r[0] == r[0]]
        for name, q in (("Q25", 0.25), ("Q50", 0.5), ("Q75", 0.75)):
            assert _within_rank_error(values, rows[col][name], q, len(values))
