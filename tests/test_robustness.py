"""Statistics on extreme columns, streams over folder-stored tables, and stored state for more than one day."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.operators.clustering import connected_components
from rebuy.operators.selection import chi2_scores, ols_fit, vif_values
from rebuy.plans import features, incremental
from rebuy.streaming import jobs as streaming
from tests.conftest import table_dir


@pytest.fixture(scope="module")
def measures(spark):
    rng = np.random.default_rng(1)
    rows = [(float(a), float(b), 0.0, int(a + b > 1)) for a, b in rng.random((200, 2))]
    rows[7] = (3e10, *rows[7][1:])
    return spark.createDataFrame(rows, "money double, share double, nothing double, TARGET int")


def test_chi_squared_of_a_feature_without_values_is_null(measures):
    scores = {r["FEATURE"]: r["CHI2"] for r in chi2_scores(measures, ["share", "nothing"]).collect()}
    assert scores["nothing"] is None and scores["share"] > 0


def test_one_huge_value_does_not_make_a_design_singular(measures):
    x = np.array(measures.select("money", "share").collect())
    lengths = np.linalg.norm(x, axis=0)
    expected = np.diag(np.linalg.inv((x / lengths).T @ (x / lengths)))
    assert vif_values(measures, ["money", "share"]) == pytest.approx(expected)
    assert vif_values(measures, ["share", "nothing"]) == [None, None]
    design = np.column_stack([np.ones(len(x)), x / [1e9, 1]])
    y = np.array(measures.select("TARGET").collect())[:, 0]
    coefficients = np.linalg.lstsq(design, y, rcond=None)[0] / [1, 1e9, 1]
    assert ols_fit(measures, ["money", "share"])["coef"] == pytest.approx(coefficients, rel=1e-4)


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(300).withColumnRenamed("id", "node")
    steps = spark.range(299).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    edges = steps.union(steps.select("dst", "src"))
    assert connected_components(nodes, edges).select("label").distinct().count() == 1


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables with sales stored as a folder of three files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in os.listdir(table_dir("sf0.001")):
        if not name.startswith("transactions"):
            os.symlink(os.path.join(table_dir("sf0.001"), name), os.path.join(root, name))
    spark.read.parquet(f"{table_dir('sf0.001')}/transactions.parquet").repartition(3).write.parquet(f"{root}/transactions.parquet")
    return root


def _rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def test_streams_read_tables_stored_as_folders_and_resume(spark, folders, monkeypatch):
    monkeypatch.setattr(streaming, "FILES_PER_BATCH", 1)
    expected = _rows(features.daily_rollup(spark, folders))
    assert expected and _rows(streaming.stream_daily_rollup(spark, folders)) == expected
    assert _rows(streaming.stream_daily_rollup(spark, folders)) == expected  # nothing is added twice


def test_every_day_has_its_own_latest_purchases(spark, folders):
    for day in (dt.date(2021, 9, 30), dt.date(2020, 12, 31)):
        assert _rows(streaming.stream_latest_purchase(spark, folders, as_of=day)) == _rows(features.latest_purchase(spark, folders, as_of=day))


def test_every_day_has_its_own_refreshed_features(spark, folders):
    for day in (dt.date(2021, 9, 30), dt.date(2020, 12, 31)):
        refreshed = incremental.refresh_features_incremental(spark, folders, as_of=day, loads=2)
        assert _rows(refreshed) == _rows(features.build_features(spark, folders, as_of=day))


def test_the_newest_load_counts_in_any_time_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        rows = spark.createDataFrame([(dt.datetime(2021, 5, d, tzinfo=dt.timezone.utc),) for d in (1, 2, 3)], "load_ts timestamp")
        assert incremental.load_cuts(rows, 2)[-1] == dt.datetime(2021, 5, 3, tzinfo=dt.timezone.utc)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_waiting_loads_share_one_pass_and_are_committed_in_order(spark, folders, monkeypatch):
    commits, passes = [], []
    write, gather = incremental.replace_partitions, incremental.sales_by_load

    def commit(rows, table, by):
        if len(commits) == 2:
            raise InterruptedError("stopped before the third load")
        write(rows, table, by)
        commits.append(spark.table(table).agg(F.max("LOADED_TO")).first()[0])

    monkeypatch.setattr(incremental, "replace_partitions", commit)
    monkeypatch.setattr(incremental, "sales_by_load", lambda *a: passes.append(a[1:3]) or gather(*a))
    with pytest.raises(InterruptedError):
        incremental.refresh_features_incremental(spark, folders, table="stopped_refresh")
    cuts = passes[0][1]
    assert len(passes) == 1 and len(cuts) == 4 and passes[0][0] is None
    monkeypatch.setattr(incremental, "replace_partitions", write)
    resumed = _rows(incremental.refresh_features_incremental(spark, folders, table="stopped_refresh"))
    assert resumed == _rows(features.build_features(spark, folders))
    # The second run starts after the last load that was committed with rows.
    assert len(passes) == 2 and (passes[1][0] is None or incremental._micros(passes[1][0]) == commits[-1])
    parts = spark.table("stopped_refresh").groupBy("LOADED_TO").count().collect()
    assert {r["LOADED_TO"] for r in parts} <= {incremental._micros(c) for c in cuts}
