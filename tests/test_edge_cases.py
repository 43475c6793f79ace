"""Hand-made rows for boundaries, fan-out and missing values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rebuy.functions.cleaning import impute_by_name, preprocess, select_features
from rebuy.functions.columns import decode_flags, fixed_decile, period_key, predicted_class
from rebuy.operators import evaluation as ev
from rebuy.operators import features as ft
from rebuy.operators import selection as sel
from rebuy.operators.forest import ForestModel
from rebuy.plans import features as plans
from rebuy.plans.features import build_feature_history, build_feature_table
from rebuy.sources.tables import SOURCE_SCHEMAS

D = dt.date


def _txn(spark, rows):
    data = [
        (i, day, Decimal(str(s)), None if c is None else Decimal(str(c)), None if g is None else Decimal(g), f, t, dt.datetime(2021, 10, 1))
        for i, day, s, c, g, f, t in rows
    ]
    return spark.createDataFrame(data, SOURCE_SCHEMAS["transactions"])


# Feature build fixture: (txn, customer, day, sales, coupon, gross, format, type).
FEATURE_ROWS = [
    (1, 1, D(2021, 8, 31), 100.90, 5.00, "1", 1, "S"),
    (2, 1, D(2021, 8, 31), 20.00, 0.00, "1", 1, "M"),
    (3, 1, D(2021, 2, 28), 10.00, 1.00, "1", 1, "S"),
    (4, 1, D(2021, 2, 27), 999.00, 9.00, "1", 1, "S"),
    (5, 1, D(2021, 9, 15), 50.00, 0.00, "1", 1, "R"),
    (6, 1, D(2021, 10, 1), 70.00, 0.00, "1", 1, "S"),
    (7, 2, D(2020, 9, 30), -40.00, -2.00, "1", 1, "S"),
    (8, 3, D(2020, 9, 29), 30.00, 0.00, "1", 1, "S"),
    (9, 0, D(2021, 9, 1), 30.00, 0.00, "1", 1, "S"),
    (10, 4, D(2021, 3, 31), 15.50, None, "1", 1, "S"),
    (11, 4, D(2021, 4, 10), 11.00, 0.00, None, 1, "S"),
    (12, 4, D(2021, 4, 11), 12.00, 0.00, "1", 2, "S"),
    (13, 5, D(2021, 6, 1), 8.00, 1.00, "1", 1, "S"),
    (14, 2, D(2020, 3, 30), 5.00, 0.00, "1", 1, "S"),
]


def test_feature_build_edge_rows(spark):
    txns = _txn(spark, [(t, d, s, c, g, f, ty) for t, _, d, s, c, g, f, ty in FEATURE_ROWS])
    links = spark.createDataFrame([(t, c) for t, c, *_ in FEATURE_ROWS], SOURCE_SCHEMAS["txn_customer"])
    addresses = spark.createDataFrame(
        [(1, 10, "N"), (2, 20, "Y"), (4, 40, "N"), (4, 41, "N"), (5, 50, "N"), (5, 50, "N")],
        SOURCE_SCHEMAS["customer_address"],
    )
    tables = {"transactions": txns, "txn_customer": links, "customer_address": addresses}
    out = build_feature_table(tables, D(2021, 9, 30)).select(
        "CUSTOMER_ID", "ADDRESS_ID", "PREVIOUS_PURCHASE", "FP", "SALES_6M", "COUPON_EXPENSE_6M", "FREQUENCY_6M",
        "PRESENCE_OF_CHILD",
    )
    got = sorted(tuple(r) for r in out.collect())
    want = [
        (1, 10, D(2021, 8, 31), "2021P04", Decimal("130.90"), Decimal("6.00"), 2, 99),
        (2, None, D(2020, 9, 30), "2020P05", Decimal("-35.00"), Decimal("-2.00"), 2, 99),
        (4, 40, D(2021, 3, 31), "2020P11", Decimal("15.50"), None, 1, 99),
        (4, 41, D(2021, 3, 31), "2020P11", Decimal("15.50"), None, 1, 99),
        (5, 50, D(2021, 6, 1), "2021P02", Decimal("16.00"), Decimal("2.00"), 1, 99),
    ]
    assert got == want


def test_frequency_is_capped(spark):
    days = [D(2021, 9, 30) - dt.timedelta(days=i) for i in range(25)]
    daily = spark.createDataFrame(
        [(7, d, Decimal("1.00"), Decimal("0.00"), 1) for d in days],
        "CUSTOMER_ID long, DAY date, SALES decimal(28,2), COUPON_EXPENSE decimal(28,2), TXN_ROWS long",
    )
    row = ft.trailing_features(daily, D(2021, 9, 30)).first()
    assert row["FREQUENCY_6M"] == 20
    assert row["SALES_6M"] == Decimal("25.00")


def test_days_with_the_same_latest_purchase_share_one_anchor(spark):
    days = [D(2020, 2, 29), D(2020, 8, 31), D(2021, 2, 28), D(2021, 8, 31)]
    purchases = [
        (1, D(2020, 2, 28), "1.00"), (1, D(2020, 2, 29), None), (1, D(2020, 8, 31), "4.00"), (1, D(2021, 2, 27), "8.00"),
        (2, D(2019, 2, 28), "1.00"), (2, D(2020, 2, 28), "2.00"), (2, D(2021, 9, 1), "4.00"),
        (3, D(2018, 1, 1), "1.00"), (4, D(2021, 3, 1), None), (None, D(2020, 8, 1), "1.00"),
    ]
    daily = spark.createDataFrame(purchases, "CUSTOMER_ID long, DAY date, SALES string").selectExpr(
        "CUSTOMER_ID", "DAY", "CAST(SALES AS DECIMAL(28,2)) AS SALES", "CAST(NULL AS DECIMAL(28,2)) AS COUPON_EXPENSE"
    )
    anchors = ft.trailing_features(daily, days)
    assert anchors.count() == anchors.select("CUSTOMER_ID", "PREVIOUS_PURCHASE").distinct().count() == 6
    stacked = anchors.withColumn("AS_OF", F.explode("AS_OF"))
    for day in days:
        alone = ft.trailing_features(daily, day)
        found = stacked.filter(F.col("AS_OF") == day).select(alone.columns)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, alone.collect()), key=repr)


def test_feature_history_reads_each_source_once(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}
    history = build_feature_history(tables, [D(2021, 7, 31), D(2021, 8, 31), D(2021, 9, 30)])
    # Daily sales, addresses and five snapshots, however many days there are.
    assert history._jdf.queryExecution().analyzed().collectLeaves().size() == 7


def test_snapshot_coverage_counts_each_customer_of_an_address_once(spark, monkeypatch):
    txns = _txn(spark, [(i, D(2021, 8, 31), 1, 0, "1", 1, "S") for i in range(1, 7)])
    links = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5)], SOURCE_SCHEMAS["txn_customer"])
    homes = [(1, 10, "N"), (1, 10, "N"), (1, 11, "N"), (2, 10, "N"), (3, 12, "N"), (4, None, "N"), (5, 13, "Y")]
    tables = {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}
    tables |= {"transactions": txns, "txn_customer": links, "customer_address": spark.createDataFrame(homes, SOURCE_SCHEMAS["customer_address"])}
    for name, keys in {
        "address_rfm": [(10, "2021P04"), (10, "2021P04"), (12, "2021P03"), (None, "2021P04"), (99, "2021P04")],
        "address_seasonality": [(11, "2021P04"), (12, "2021P04")],
    }.items():
        rows = [key + (None,) * (len(SOURCE_SCHEMAS[name]) - 2) for key in keys]
        tables[name] = spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
    monkeypatch.setattr(plans, "load_sources", lambda *_: tables)
    covered = plans.snapshot_coverage(spark, "")
    found = {r["SNAPSHOT"]: (r["FP"], r["ANCHORS"], r["MATCHED"], r["MATCH_RATE"]) for r in covered.collect()}
    assert found == {name: ("2021P04", 4, 0, 0.0) for name in ft.SNAPSHOT_TABLES} | {
        "address_rfm": ("2021P04", 4, 2, 0.5), "address_seasonality": ("2021P04", 4, 2, 0.5),
    }
    # Snapshot rows are dealt out once, by the key that they are joined on.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plans.snapshot_coverage(spark, "")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(ADDRESS_ID") == 2 and "Exchange hashpartitioning(SNAPSHOT" not in plan


def test_repurchase_label_boundaries(spark):
    rows = [
        (1, D(2021, 1, 1)), (1, D(2021, 4, 1)),  # 90 days later: labelled 1
        (2, D(2021, 1, 1)), (2, D(2021, 4, 2)),  # 91 days later: 0
        (3, D(2021, 1, 1)),  # never again: 0
        (4, D(2021, 7, 3)),  # 89 days before as_of: dropped
    ]
    daily = spark.createDataFrame([(c, d, None, None, 1) for c, d in rows], "CUSTOMER_ID long, DAY date, SALES decimal(28,2), COUPON_EXPENSE decimal(28,2), TXN_ROWS long")
    got = {(r["CUSTOMER_ID"], r["PURCHASE_DAY"]): r["TARGET"] for r in ft.repurchase_label(daily, D(2021, 9, 30)).collect()}
    assert got[(1, D(2021, 1, 1))] == 1
    assert got[(2, D(2021, 1, 1))] == 0
    assert got[(3, D(2021, 1, 1))] == 0
    assert (4, D(2021, 7, 3)) not in got


def test_period_key_and_flags(spark):
    df = spark.createDataFrame([(D(2021, 3, 31), None, 1), (D(2021, 8, 31), 0, 0)], "d date, a int, b int")
    got = df.select(period_key("d").alias("fp"), decode_flags(["a", "b"]).alias("code")).collect()
    assert [r["fp"] for r in got] == ["2020P11", "2021P04"]
    assert [r["code"] for r in got] == [2, 99]


def test_fill_rules_and_clamp(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, None, None, 130.9), (2, 3, 4, 5, 6, 7, -35.0), (3, None, None, None, None, None, None), (4, 1, 1, 1, 1, 1, float("nan"))],
        "CUSTOMER_ID long, ECOM_R_DECILE long, PH_REDEEM90D long, PH_MREDEEM90D long, RECENCY_6M long, ADDRESS_ID long, SALES_6M double",
    )
    filled = impute_by_name(df).orderBy("CUSTOMER_ID").collect()
    assert (filled[0]["ECOM_R_DECILE"], filled[0]["PH_REDEEM90D"], filled[0]["PH_MREDEEM90D"], filled[0]["RECENCY_6M"], filled[0]["ADDRESS_ID"]) == (11, 366, 0, 0, 0)
    clean = preprocess(df).orderBy("CUSTOMER_ID").collect()
    assert [r["SALES_6M"] for r in clean] == [130, 0, 0, 0]
    assert preprocess(preprocess(df)).orderBy("CUSTOMER_ID").collect() == clean


def test_missing_features_are_named(spark):
    df = spark.createDataFrame([(1.0, 2)], "sales_6m double, OTHER long")
    with pytest.raises(ValueError, match="FREQUENCY_6M"):
        select_features(df)


@pytest.mark.parametrize(
    "p,want",
    [(0.0, 10), (0.19662877, 10), (0.19662878, 9), (0.77079006, 2), (1.0, 1), (1.1, None), (None, None), (-0.1, None)],
)
def test_fixed_deciles(spark, p, want):
    df = spark.createDataFrame([(p,)], "p double")
    assert df.select(fixed_decile("p").alias("d")).first()["d"] == want
    documented = df.select(fixed_decile("p", best=10).alias("d")).first()["d"]
    assert documented == (None if want is None else 11 - want)


def test_class_at_one_half(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,)], "p double")
    assert [r[0] for r in df.select(predicted_class("p")).collect()] == [0, 1]


def test_chi2_and_auc_examples(spark):
    df = spark.createDataFrame(list(zip([1, 2, 1, 99, 2, 99], [0, 0, 0, 1, 1, 1])), "x long, TARGET int")
    chi2 = sel.chi2_scores(df, ["x"]).first()["CHI2"]
    assert math.isclose(chi2, 188.3137, rel_tol=1e-5)
    df2 = spark.createDataFrame(list(zip([2, 3, 4, 0, 1, 100], [0, 0, 0, 1, 1, 1])), "x long, TARGET int")
    assert math.isclose(sel.univariate_auc(df2, ["x"]).first()["AUC"], 1 / 3)
    df3 = spark.createDataFrame(list(zip([0.1, 0.4, 0.4, 0.8], [0, 0, 1, 1])), "P double, TARGET int")
    assert math.isclose(ev.roc_auc(df3, by=None).first()["AUC"], 0.875)


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 10]], "P double")
    edges = {r["Q"]: r["EDGE"] for r in ev.quantile_edges(df).collect()}
    assert edges[0] == 1.0 and math.isclose(edges[10], 1.4) and edges[50] == 2.0 and math.isclose(edges[90], 7.2)


def test_vif_and_ols_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    x[:, 2] = x[:, 0] * 0.5 + rng.normal(size=200) * 0.1
    y = (x[:, 0] + rng.normal(size=200) > 0).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "TARGET": y}))
    G = x.T @ x
    want = np.diag(G) * np.diag(np.linalg.inv(G))
    assert np.allclose(sel.vif_values(df, ["a", "b", "c"]), want)
    fit = sel.ols_fit(df, ["a", "b", "c"])
    X1 = np.column_stack([np.ones(200), x])
    beta = np.linalg.lstsq(X1, y, rcond=None)[0]
    assert np.allclose(fit["coef"], beta)


def test_forest_scoring_paths_agree(spark):
    nodes = pd.DataFrame(
        {
            "tree": [0, 0, 0, 1, 1, 1],
            "node": [0, 1, 2, 0, 1, 2],
            "feature": ["SALES_6M", None, None, "frequency_6m", None, None],
            "threshold": [100.0, None, None, 2.5, None, None],
            "left_child": [1, -1, -1, 1, -1, -1],
            "right_child": [2, -1, -1, 2, -1, -1],
            "weight0": [None, 48.0, 16.0, None, 40.0, 8.0],
            "weight1": [None, 16.0, 48.0, None, 24.0, 56.0],
        }
    )
    model = ForestModel.from_pandas(nodes)
    cols = {f: [0.0, 0.0, 0.0] for f in model.features}
    cols["SALES_6M"] = [50.0, 100.0, 150.0]
    cols["FREQUENCY_6M"] = [1.0, 3.0, 2.5]
    df = spark.createDataFrame(pd.DataFrame(cols))
    expr = [r[0] for r in df.select(model.probability(df)).collect()]
    arrow = [r[0] for r in df.select(model.probability(df, max_expression_nodes=0)).collect()]
    assert expr == arrow == [(16 / 64 + 24 / 64) / 2, (16 / 64 + 56 / 64) / 2, (48 / 64 + 24 / 64) / 2]


def test_union_cohorts_keeps_duplicates(spark):
    from rebuy.functions.cleaning import union_cohorts

    a = spark.createDataFrame([(1, 2.0), (1, 2.0)], "customer_id long, Sales_6M double")
    b = spark.createDataFrame([(3, 4)], "CUSTOMER_ID long, FREQUENCY_6M long")
    out = union_cohorts([a, b], {"Sales_6M": "SALES_6M", "customer_id": "CUSTOMER_ID"}, ["2021-03", "2021-04"])
    rows = sorted(out.select("CUSTOMER_ID", "SALES_6M", "FREQUENCY_6M", "COHORT").collect())
    assert [tuple(r) for r in rows] == [(1, 2.0, None, "2021-03"), (1, 2.0, None, "2021-03"), (3, None, 4, "2021-04")]
