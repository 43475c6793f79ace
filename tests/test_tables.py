"""Catalog tables that jobs publish: what other tools read after one run, a rerun and a failed run."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from rebuy.plans import features, scoring
from rebuy.plans.reference_sql import reference_sql
from rebuy.sources.sinks import open_table, replace_partitions, replace_table, upsert, write_csv, write_scores
from tests.compare import assert_same, duckdb_result
from tests.conftest import table_dir

DAYS = (dt.date(2021, 7, 31), dt.date(2021, 8, 31), dt.date(2021, 9, 30))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replaced_table_holds_the_last_run_and_survives_a_failed_one(spark):
    replace_table(spark.range(5), "replaced")
    first = replace_table(spark.range(3).withColumn("x", F.lit("a")), "replaced")
    broken = spark.range(3).withColumn("x", F.raise_error(F.lit("no such day")).cast("string"))
    with pytest.raises(Exception, match="no such day"):
        replace_table(broken, "replaced")
    assert _rows(spark.table("replaced")) == [(0, "a"), (1, "a"), (2, "a")]
    replace_table(spark.range(1).withColumn("x", F.lit("b")), "replaced")
    assert spark.table("replaced").count() == 1 and first.count() == 3


def test_partitions_are_replaced_alone_and_found_by_a_new_catalog(spark):
    days = spark.createDataFrame([(1, "mon", 7), (2, "tue", 7)], "a int, day string, b int")
    replace_partitions(days, "by_day", ["day"])
    replace_partitions(days.filter("a = 2").withColumn("b", F.lit(9)), "by_day", ["day"])
    replace_partitions(days.limit(0), "by_day", ["day"])
    spark.sql("DROP TABLE by_day")
    stored = open_table(spark, "by_day", spark.createDataFrame([], "a int, b int, day string").schema, ["day"])
    assert _rows(stored) == [(1, 7, "mon"), (2, 9, "tue")]


def test_upsert_keeps_one_current_row_and_repeats_harmlessly(spark):
    def newest(rows):
        return rows.groupBy("id", "BUCKET").agg(F.max("v").alias("v"))

    for delta in ([(1, 5), (2, 5)], [(2, 9), (3, 1), (3, 0)], [(2, 9), (3, 1), (3, 0)], []):
        table = upsert(spark.createDataFrame(delta, "id long, v int"), "current_rows", "id", newest, buckets=4)
    assert _rows(table) == [(1, 5), (2, 9), (3, 1)]


def test_scores_table_modes_and_days(spark):
    scores = spark.createDataFrame([(1, dt.date(2021, 9, 1), 3, 0.5)], "CUSTOMER_ID int, PREVIOUS_PURCHASE date, DECILE int, P double")
    for mode in ("append", "append", "replace", "append"):
        write_scores(scores, "plain_scores", mode)
    assert spark.table("plain_scores").count() == 2
    with pytest.raises(FileExistsError):
        write_scores(scores, "plain_scores", "fail")
    for day in DAYS:
        write_scores(scores, "daily_scores", "fail", day)
    write_scores(scores, "daily_scores", "append", DAYS[0])
    write_scores(scores.union(scores).union(scores), "daily_scores", "replace", DAYS[1])
    assert [n for _, n in _rows(spark.table("daily_scores").groupBy("AS_OF").count())] == [2, 3, 1]
    with pytest.raises(ValueError, match="if_exists"):
        write_scores(scores, "plain_scores", "merge")


def test_csv_files_lie_at_the_given_path(spark, tmp_path):
    write_csv(spark.range(2).withColumn("name", F.lit('a "b", c')), f"{tmp_path}/out")
    rows = [row for part in glob.glob(f"{tmp_path}/out/*.csv") for row in csv.DictReader(open(part), escapechar="\\", doublequote=False)]
    assert sorted(r["id"] for r in rows) == ["0", "1"] and rows[0]["name"] == 'a "b", c'


def test_published_features_are_a_plain_table(spark):
    for day in (DAYS[0], DAYS[2]):
        built = features.build_features(spark, table_dir("sf0.001"), day, table="features_of_the_day")
        assert _rows(spark.table("features_of_the_day")) == _rows(built)


def test_backfilled_days_equal_daily_runs_and_reruns_change_nothing(spark):
    folder = table_dir("sf0.001")
    history = scoring.backfill_scores(spark, folder, DAYS[1:], table="history")
    for day in DAYS[1:]:
        daily = scoring.score_customers(spark, folder, day)
        assert daily.count() and _rows(history.filter(F.col("AS_OF") == day).drop("AS_OF")) == _rows(daily)
        sql = reference_sql()["score_customers"].replace("DATE '2021-09-30'", f"DATE '{day}'")
        assert_same(daily.toPandas(), duckdb_result(folder, sql))
    before = _rows(history)
    assert _rows(scoring.backfill_scores(spark, folder, DAYS[1:2], table="history")) == [r for r in before if r[0] == DAYS[1]]
    spark.createDataFrame([(1, None, None, None, DAYS[2])], spark.table("history").schema).write.insertInto("history", overwrite=True)
    resumed = scoring.backfill_scores(spark, folder, DAYS, table="history", missing_only=True)
    assert resumed.filter(F.col("AS_OF") == DAYS[2]).count() == 1  # a day that the table has is left as it is
    assert resumed.filter(F.col("AS_OF") == DAYS[0]).count() == scoring.score_customers(spark, folder, DAYS[0]).count()


def test_month_ends():
    assert scoring.month_ends(dt.date(2021, 3, 31), 4) == [dt.date(2020, 12, 31), dt.date(2021, 1, 31), dt.date(2021, 2, 28), dt.date(2021, 3, 31)]
