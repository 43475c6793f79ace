"""Campaign jobs on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rebuy.operators.calibration import calibrate, fit_curve
from rebuy.operators.households import held_out, shared_households
from rebuy.operators.retention import purchase_waits, return_curve
from rebuy.operators.rfm import address_activity, latest_months
from rebuy.operators.scoring import score_rows
from rebuy.plans import campaigns
from rebuy.plans.campaigns import differing_scores
from rebuy.plans.features import build_feature_table, load_sources
from rebuy.plans.incremental import latest_versions
from rebuy.plans.scoring import load_forest
from rebuy.sources.sinks import format_scores, stage
from rebuy.sources.tables import SOURCE_SCHEMAS
from tests.conftest import table_dir

SCORES = "CUSTOMER_ID long, PREVIOUS_PURCHASE timestamp_ntz, DECILE long, P double"
DAY = dt.datetime(2021, 9, 1)


def test_households_reach_through_chains_of_addresses(spark):
    rows = [(5, 10, "N"), (4, 10, "N"), (4, 11, "N"), (9, 11, "N"), (9, 12, "N"), (2, 12, "N"), (2, 12, "N")]
    # Customer 1 shares only a purged address, 7 lives alone, and unknown ids and addresses link nobody.
    rows += [(1, 10, "Y"), (7, 13, "N"), (0, 13, "N"), (8, 0, "N"), (6, 0, "N"), (3, None, "N"), (None, 13, "N")]
    found = shared_households(spark.createDataFrame(rows, SOURCE_SCHEMAS["customer_address"]))
    assert {tuple(r) for r in found.collect()} == {(5, 2), (4, 2), (9, 2), (2, 2)}
    assert shared_households(spark.createDataFrame([], SOURCE_SCHEMAS["customer_address"])).count() == 0


def test_a_tenth_of_households_is_held_out(spark):
    ids = spark.range(50_000).withColumn("OUT", held_out("id"))
    assert abs(ids.agg(F.avg(F.col("OUT").cast("int"))).first()[0] - 0.1) < 0.01
    other = ids.withColumn("OTHER", held_out("id", seed=7))
    assert other.filter("OUT AND OTHER").count() < 1_000


def test_open_waits_count_until_they_end(spark):
    days = [(1, "2021-09-01"), (1, "2021-09-03"), (2, "2021-09-20"), (2, "2021-09-25"), (3, "2021-09-27"), (3, "2021-10-05")]
    daily = spark.createDataFrame(days, "CUSTOMER_ID long, DAY string").withColumn("DAY", F.to_date("DAY"))
    rows = [tuple(r) for r in return_curve(purchase_waits(daily, dt.date(2021, 9, 30))).orderBy("DAYS").collect()]
    # Waits: 2 and 5 days with a return; 27, 5 and 3 days still open.
    assert [r[:3] for r in rows] == [(2, 5, 1), (5, 3, 1)]
    assert [r[3] for r in rows] == pytest.approx([0.8, 0.8 * 2 / 3])
    assert return_curve(purchase_waits(daily.limit(0), dt.date(2021, 9, 30))).count() == 0


def test_calibration_pools_falling_rates(spark):
    rows = [(0.1, 0), (0.1, 0), (0.3, 1), (0.5, 0), (0.5, 0), (0.9, 1), (None, 1), (0.7, None), (0.95, None), (0.0, None)]
    scored = spark.createDataFrame(rows, "P double, TARGET int")
    curve = fit_curve(scored)
    found = {r["P"]: r["CALIBRATED"] for r in calibrate(scored, curve).collect()}
    assert found[None] is None
    third = 1 / 3
    assert {p: v for p, v in found.items() if p is not None} == pytest.approx({0.0: 0.0, 0.1: 0.0, 0.3: third, 0.5: third, 0.7: 2 * third, 0.9: 1.0, 0.95: 1.0})
    unlabelled = scored.filter("TARGET IS NULL")
    assert {r["CALIBRATED"] for r in calibrate(unlabelled, fit_curve(unlabelled)).collect()} == {None}


def test_only_differing_scores_are_listed(spark):
    old = spark.createDataFrame([(1, DAY, 3, 0.5), (1, DAY, 3, 0.5), (2, DAY, 1, 0.9), (3, None, None, None), (4, DAY, 2, 0.7)], SCORES)
    new = spark.createDataFrame([(1, DAY, 3, 0.5 + 5e-10), (2, DAY, 1, 0.9), (3, None, None, None), (4, DAY, 2, 0.6)], SCORES)
    listed = lambda a, b: sorted((r["CUSTOMER_ID"], r["OLD_ROWS"], r["NEW_ROWS"]) for r in differing_scores(a, b).collect())
    assert listed(old, new) == [(1, 2, 1), (4, 0, 1), (4, 1, 0)]
    assert listed(new, old) == [(1, 1, 2), (4, 0, 1), (4, 1, 0)]
    assert listed(old, old) == []
    with pytest.raises(ValueError, match="DECILE"):
        differing_scores(old.drop("DECILE"), new)


def test_flagged_and_all_sales_give_both_feature_tables(spark):
    first, second = dt.datetime(2021, 10, 1), dt.datetime(2021, 10, 2)
    rows = [  # sale, day, sales, format, type, loaded; all made up
        (1, "2021-08-31", "10.00", 1, "S", first), (1, "2021-08-31", "10.00", 1, "S", second),  # delivered twice
        (2, "2021-09-01", "20.00", 1, "S", first), (2, "2021-09-01", "25.00", 1, "S", second),  # another amount
        (3, "2021-09-05", "5.00", 1, "M", first), (3, "2021-09-05", "5.00", 1, "R", second),  # no longer counts
        (4, "2021-07-01", None, 1, "S", first), (5, "2021-09-02", "7.00", 1, "S", first),
        (6, "2021-09-03", "8.00", 1, "S", first), (6, "2021-10-03", "8.00", 1, "S", second),  # moved after the day
    ]
    data = spark.createDataFrame(rows, "id long, day string, sales string, format int, type string, loaded timestamp")
    txns = data.selectExpr(
        "id AS transaction_guid", "DATE(day) AS transaction_booked_date", "CAST(sales AS DECIMAL(18,2)) AS sales", "CAST(NULL AS DECIMAL(18,2)) AS coupon_expense",
        "CAST(1 AS DECIMAL(18,2)) AS gross_sales", "format AS concept_format_id", "type AS sales_transaction_type_code", "loaded AS load_ts",
    )
    links = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 3), (4, 3), (4, 4), (5, 5), (5, 5), (6, 6)], SOURCE_SCHEMAS["txn_customer"])
    homes = spark.createDataFrame([(1, 10, "N"), (1, 11, "N"), (3, 10, "N"), (3, 10, "N"), (5, None, "N")], SOURCE_SCHEMAS["customer_address"])
    tables = {"transactions": txns, "txn_customer": links, "customer_address": homes}
    both = build_feature_table(tables | {"transactions": latest_versions(txns, flag="ONCE")}, "2021-09-30", "ONCE")
    for once, sales in ((False, txns), (True, latest_versions(txns))):
        alone = build_feature_table(tables | {"transactions": sales}, "2021-09-30")
        found = both.filter(F.col("ONCE") == once).select(alone.columns)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, alone.collect())) != []


def test_compared_runs_are_whole_and_read_the_sources_once(spark, monkeypatch):
    folder, compared = table_dir("sf0.001"), []
    monkeypatch.setattr(campaigns, "stage", lambda df, name: compared.append(df) or stage(df, name))
    found = campaigns.compare_score_runs(spark, folder)
    tables, model = load_sources(spark, folder), load_forest(spark, folder)
    once = tables | {"transactions": latest_versions(tables["transactions"])}
    old, new = (format_scores(score_rows(build_feature_table(t), model)) for t in (tables, once))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, differing_scores(old, new).collect()))
    assert compared[0].count() == old.count() + new.count()
    assert compared[0]._jdf.queryExecution().optimizedPlan().collectLeaves().size() == len(tables)


def test_an_address_has_one_row_per_period_of_its_sales(spark):
    sales = [(1, "2020-01-05", "3.00"), (1, "2020-01-31", None), (2, "2020-01-31", "2.00"), (1, "2020-03-01", "5.00"), (2, "2021-06-30", None)]
    daily = spark.createDataFrame(sales, "CUSTOMER_ID long, DAY string, SALES string")
    daily = daily.select("CUSTOMER_ID", F.to_date("DAY").alias("DAY"), F.col("SALES").cast("decimal(28,2)").alias("SALES"))
    homes = spark.createDataFrame([(1, 7, "N"), (2, 7, "N"), (2, 8, "N")], SOURCE_SCHEMAS["customer_address"])
    found = address_activity(daily, homes, ["2020P01", "2020P02", "2020P12", "2021P01", "2021P02", "2021P03", "2021P06"])
    rows = {(r["address_guid"], r["fiscal_period_name"]): (r["RECENCY_DAYS"], r["FREQUENCY"], float(r["MONETARY"])) for r in found.collect()}
    assert {p: v for (a, p), v in rows.items() if a == 7} == {
        "2020P01": (0, 2, 5.0), "2020P02": (29, 2, 5.0), "2020P12": (305, 3, 10.0), "2021P01": (336, 1, 5.0), "2021P02": (364, 1, 5.0), "2021P06": (0, 1, 0.0),
    }
    assert sorted(p for a, p in rows if a == 8) == ["2020P01", "2020P02", "2020P12", "2021P06"]


def test_months_are_not_copied_to_all_their_periods(spark):
    months = spark.createDataFrame([(7, m) for m in (*range(36), 40, 60)] + [(8, 3)], "address_guid long, month int")
    found = sorted(tuple(r) for r in latest_months(months).select("address_guid", "period", "month").collect())
    expected = [(7, p, p) for p in range(36)] + [(7, p, 35) for p in range(36, 40)] + [(7, p, 40) for p in range(40, 52)]
    assert found == expected + [(7, p, 60) for p in range(60, 72)] + [(8, p, 3) for p in range(3, 15)]
