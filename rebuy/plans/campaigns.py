"""Campaign jobs: who to mail, whom to hold out, what past scores were worth, and when customers return."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.constants import DEFAULT_AS_OF, HORIZON_DAYS, SCORE_COLUMNS
from rebuy.operators import retention
from rebuy.operators.calibration import calibrate, fit_curve
from rebuy.operators.features import customer_sales, latest_purchase, qualifies
from rebuy.operators.features import daily_rollup as roll_up
from rebuy.operators.households import held_out, shared_households
from rebuy.operators.rfm import address_activity, period_numbers, rfm_deciles
from rebuy.operators.scoring import ID_COLUMNS, score_rows
from rebuy.plans.features import SALES_TABLES, as_date, build_feature_table, daily_sales, feature_day_bounds, load_sources
from rebuy.plans.incremental import latest_versions
from rebuy.plans.scoring import load_forest
from rebuy.sources.sinks import format_scores, replace_partitions, replace_table, stage, write_csv
from rebuy.sources.store import run_path
from rebuy.sources.tables import read_source

#: How far the probabilities of two equal score rows may differ.
SAME_SCORE = 1e-9
#: Monthly periods of the snapshot table, as the warehouse delivers them.
RFM_PERIODS = tuple(f"{m // 12}P{m % 12 + 1:02}" for m in range(2019 * 12 + 8, 2021 * 12 + 8))


def mailing_list(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, csv: str | None = None) -> DataFrame:
    """One customer per household address, the likeliest to buy again, also written as CSV.

    Customers are reduced to one row per address before addresses are, so an
    address with very many customers is summed up in many tasks.
    """
    features = build_feature_table(load_sources(spark, source_dir), as_of).filter(F.col("ADDRESS_ID").isNotNull())
    scored = score_rows(features, load_forest(spark, source_dir)).filter(F.col("P").isNotNull())
    candidates = scored.groupBy("ADDRESS_ID", "CUSTOMER_ID").agg(F.max(F.struct("P", "DECILE")).alias("best"))
    chosen = F.max(F.struct("best.P", (-F.col("CUSTOMER_ID")).alias("last_id"), "best.DECILE"))
    listed = candidates.groupBy("ADDRESS_ID").agg(chosen.alias("best"), F.count("*").alias("HOUSEHOLD_CUSTOMERS"))
    listed = stage(
        listed.select(
            F.col("ADDRESS_ID").cast("long").alias("ADDRESS_ID"),
            (-F.col("best.last_id")).alias("CUSTOMER_ID"),
            F.col("best.DECILE").cast("long").alias("DECILE"),
            "best.P",
            "HOUSEHOLD_CUSTOMERS",
        ),
        "mailing_list",
    )
    write_csv(listed, csv or run_path(spark, "mailing_list_csv"))
    return listed


def campaign_holdout(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Recently active customers, their households, and whether the household gets no campaign."""
    as_of = as_date(as_of)
    tables = load_sources(spark, source_dir, (*SALES_TABLES, "customer_address"))
    active = latest_purchase(daily_sales(tables, dt.date(as_of.year - 1, 1, 1), as_of), as_of).select("CUSTOMER_ID")
    joined = active.join(shared_households(tables["customer_address"]), "CUSTOMER_ID", "left")
    rows = joined.select("CUSTOMER_ID", F.coalesce("HOUSEHOLD_ID", "CUSTOMER_ID").alias("HOUSEHOLD_ID"))
    return rows.withColumn("HELD_OUT", held_out("HOUSEHOLD_ID", share, seed))


def campaign_backtest(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = dt.date(2021, 6, 30), horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Per decile of the scores at a past ``as_of``: customers, and who of them bought in the days after it, and for how much."""
    as_of = as_date(as_of)
    tables = load_sources(spark, source_dir)
    scored = score_rows(build_feature_table(tables, as_of), load_forest(spark, source_dir)).filter(F.col("P").isNotNull())
    customers = scored.groupBy("CUSTOMER_ID").agg(F.max(F.struct("P", "DECILE")).alias("best"))
    later = customer_sales(tables["transactions"], tables["txn_customer"], as_of + dt.timedelta(1), as_of + dt.timedelta(horizon_days))
    bought = roll_up(later).groupBy("CUSTOMER_ID").agg(F.coalesce(F.sum("SALES"), F.lit(0)).alias("SALES"))
    per_decile = customers.join(bought, "CUSTOMER_ID", "left").groupBy(F.col("best.DECILE").cast("long").alias("DECILE"))
    counted = per_decile.agg(F.count("*").alias("CUSTOMERS"), F.count("SALES").alias("BUYERS"), F.coalesce(F.sum("SALES"), F.lit(0)).cast("decimal(28,2)").alias("SALES"))
    return counted.select("DECILE", "CUSTOMERS", "BUYERS", (F.col("BUYERS") / F.col("CUSTOMERS")).alias("BUY_RATE"), "SALES")


def return_curve(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Share of purchases not yet followed by another after each number of days."""
    as_of = as_date(as_of)
    daily = daily_sales(load_sources(spark, source_dir, SALES_TABLES), None, as_of)
    return retention.return_curve(retention.purchase_waits(daily, as_of))


def calibrate_scores(spark: SparkSession, source_dir: str, table: str = "calibration_curve") -> DataFrame:
    """Scores of the labelled extract with the repurchase rate observed at them.

    The curve replaces the catalog table ``table``; later runs pass that to ``calibrate``.
    """
    scored = score_rows(read_source(spark, source_dir, "cohort_extract"), load_forest(spark, source_dir))
    curve = replace_table(fit_curve(scored), table)
    return calibrate(scored.select(*ID_COLUMNS, "P"), curve)


def rfm_snapshots(spark: SparkSession, source_dir: str, periods: Sequence[str] = RFM_PERIODS, table: str = "rfm_snapshots") -> DataFrame:
    """Recency, frequency and money deciles per address and month; each of ``periods`` replaces its own partition of ``table``."""
    tables = load_sources(spark, source_dir, (*SALES_TABLES, "customer_address"))
    first, last = min(period_numbers(periods)) - 11, max(period_numbers(periods)) + 1
    low, high = dt.date(first // 12, first % 12 + 1, 1), dt.date(last // 12, last % 12 + 1, 1) - dt.timedelta(1)
    activity = stage(address_activity(daily_sales(tables, low, high), tables["customer_address"], periods), "address_activity")
    snapshots = rfm_deciles(activity)
    replace_partitions(snapshots, table, ["fiscal_period_name"])
    return spark.table(table).filter(F.col("fiscal_period_name").isin(list(periods))).select(snapshots.columns)


def differing_scores(old: DataFrame, new: DataFrame) -> DataFrame:
    """Score rows that don't occur equally often in both runs, with the times they occur in each.

    Probabilities up to ``SAME_SCORE`` apart are equal. Either run may be a
    scores table or a CSV export read with its header; a run that lacks one of
    the four columns, or holds values that don't fit their types, raises an error.
    """
    for run in (old, new):
        missing = [c for c in SCORE_COLUMNS if c not in run.columns]
        if missing:
            raise ValueError(f"not a scores table, it lacks {missing}")
    runs = format_scores(old).withColumn("_old", F.lit(1)).unionByName(format_scores(new).withColumn("_old", F.lit(0)))
    counts = runs.groupBy(*SCORE_COLUMNS).agg(F.sum("_old").alias("OLD_ROWS"), F.sum(1 - F.col("_old")).alias("NEW_ROWS"))
    same_row = Window.partitionBy("CUSTOMER_ID", "PREVIOUS_PURCHASE", "DECILE").orderBy("P")
    starts = F.coalesce(F.col("P") - F.lag("P").over(same_row) > SAME_SCORE, F.col("P").isNotNull()).cast("int")
    groups = counts.withColumn("_starts", starts).withColumn("_group", F.sum("_starts").over(same_row))
    summed = groups.groupBy("CUSTOMER_ID", "PREVIOUS_PURCHASE", "DECILE", "_group").agg(
        F.min("P").alias("P"), F.sum("OLD_ROWS").alias("OLD_ROWS"), F.sum("NEW_ROWS").alias("NEW_ROWS")
    )
    return summed.filter("OLD_ROWS != NEW_ROWS").select(*SCORE_COLUMNS, "OLD_ROWS", "NEW_ROWS")


def compare_score_runs(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Scores that change once re-delivered and restated sales count only once.

    Both runs are scored in full, in one pass over the sources. A sale that doesn't
    count may replace an earlier version that does, so its id and load time are kept.
    """
    model, tables = load_forest(spark, source_dir), load_sources(spark, source_dir)
    txns = tables["transactions"]
    counts = qualifies() & F.col("transaction_booked_date").between(*map(F.lit, feature_day_bounds(as_date(as_of))))
    version = ("transaction_guid", "load_ts")
    sales = txns.select(*version, *[F.when(counts, F.col(c)).alias(c) for c in txns.columns if c not in version])
    features = build_feature_table(tables | {"transactions": latest_versions(sales, flag="ONCE")}, as_of, flag="ONCE")
    runs = stage(format_scores(score_rows(features, model), "ONCE"), "score_runs")
    return differing_scores(runs.filter("NOT ONCE"), runs.filter("ONCE"))
