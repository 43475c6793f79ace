"""Jobs over the raw sales tables: features, training rows, anchors, labels, checks.

Each job reads a folder of source tables (``<name>.parquet``) and returns a
DataFrame; jobs that publish a catalog table return the rows they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rebuy.constants import DEFAULT_AS_OF, HORIZON_DAYS
from rebuy.operators import features as ft
from rebuy.sources.sinks import replace_table, stage
from rebuy.sources.tables import read_source

log = logging.getLogger(__name__)

SALES_TABLES = ("transactions", "txn_customer")
FEATURE_SOURCES = ("transactions", "txn_customer", "customer_address", *ft.SNAPSHOT_TABLES)


def as_date(as_of: dt.date | str) -> dt.date:
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def load_sources(spark: SparkSession, source_dir: str, names=FEATURE_SOURCES) -> dict[str, DataFrame]:
    """The named source tables with their declared schemas."""
    return {name: read_source(spark, source_dir, name) for name in names}


def daily_sales(
    tables: dict[str, DataFrame], day_from: dt.date | None = None, day_to: dt.date | None = None, flag: str | None = None
) -> DataFrame:
    """Daily qualifying spend per customer, optionally within booking-day bounds; with ``flag`` also that of flagged sales."""
    paired = ft.customer_sales(tables["transactions"], tables["txn_customer"], day_from, day_to, [flag] if flag else [])
    return ft.daily_rollup(paired, flag)


def feature_day_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Earliest booking day the feature job can read: six months before the active year."""
    y, m = divmod(as_of.year * 12 + as_of.month - 1 - 18, 12)
    return dt.date(y, m + 1, 1), as_of


def build_feature_table(tables: dict[str, DataFrame], as_of: dt.date | str = DEFAULT_AS_OF, flag: str | None = None) -> DataFrame:
    """The 21-column point-in-time feature table at ``as_of`` (one plan, no actions).

    ``flag`` names a boolean column of the sales rows. Two feature tables then come
    stacked, with that column: false in the one built from all sales, true in the one
    built from flagged sales only. The sources are shuffled once for both.
    """
    as_of = as_date(as_of)
    low, high = feature_day_bounds(as_of)
    daily = daily_sales(tables, low, high, flag)
    by = [flag] if flag else []
    anchors = ft.trailing_features(ft.stack_flagged(daily, flag) if flag else daily, as_of, by=("CUSTOMER_ID", *by))
    snapshots = {name: tables[name] for name in ft.SNAPSHOT_TABLES if name in tables}
    return ft.feature_rows(anchors, tables["customer_address"], snapshots, ft.period_bounds(as_of), extra=by)


def build_feature_history(tables: dict[str, DataFrame], days: Sequence[dt.date]) -> DataFrame:
    """The feature rows of several ``days``, each once with the list of days that it holds on (``AS_OF``)."""
    low, high = feature_day_bounds(min(days))[0], max(days)
    daily = stage(daily_sales(tables, low, high), "daily_sales")
    anchors = ft.trailing_features(daily, list(days))
    snapshots = {name: tables[name] for name in ft.SNAPSHOT_TABLES if name in tables}
    periods = (ft.period_bounds(min(days))[0], ft.period_bounds(high)[1])
    return ft.feature_rows(anchors, tables["customer_address"], snapshots, periods, extra=("AS_OF",))


def build_features(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, table: str = "customer_features"
) -> DataFrame:
    """Build the customer feature table at ``as_of`` and replace the stored one with it."""
    return replace_table(build_feature_table(load_sources(spark, source_dir), as_of), table)


def build_training_table(
    tables: dict[str, DataFrame], as_of: dt.date | str = DEFAULT_AS_OF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Features at every qualifying purchase day with full follow-up, plus the 90-day label."""
    as_of = as_date(as_of)
    daily = daily_sales(tables, None, as_of)
    anchors = ft.rolling_features(daily, as_of, horizon_days)
    snapshots = {name: tables[name] for name in ft.SNAPSHOT_TABLES if name in tables}
    high = ft.period_bounds(as_of)[1]
    return ft.feature_rows(anchors, tables["customer_address"], snapshots, (None, high), extra=("TARGET",))


def build_training_rows(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    horizon_days: int = HORIZON_DAYS,
    table: str = "training_rows",
) -> DataFrame:
    """Build the labelled training table and replace the stored one with it."""
    return replace_table(build_training_table(load_sources(spark, source_dir), as_of, horizon_days), table)


def daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily qualifying spend per customer over all booking dates."""
    return daily_sales(load_sources(spark, source_dir, SALES_TABLES))


def latest_purchase(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Each active customer's latest qualifying day in the year before ``as_of`` and its period key."""
    as_of = as_date(as_of)
    daily = daily_sales(load_sources(spark, source_dir, SALES_TABLES), dt.date(as_of.year - 1, 1, 1), as_of)
    return ft.latest_purchase(daily, as_of).select("CUSTOMER_ID", "PREVIOUS_PURCHASE", "FP")


def repurchase_label(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Every qualifying purchase day with full follow-up, labelled by a repurchase within the horizon."""
    as_of = as_date(as_of)
    daily = daily_sales(load_sources(spark, source_dir, SALES_TABLES), None, as_of)
    return ft.repurchase_label(daily, as_of, horizon_days).select(
        "CUSTOMER_ID", "PURCHASE_DAY", "NEXT_PURCHASE", F.col("DAYS_TO_NEXT").cast("int"), F.col("TARGET").cast("int")
    )


def one_and_done_customers(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Active customers with their number of purchase days; OAD = 1 for exactly one."""
    as_of = as_date(as_of)
    daily = daily_sales(load_sources(spark, source_dir, SALES_TABLES), dt.date(as_of.year - 1, 1, 1), as_of)
    return ft.purchase_days(daily, as_of).select("CUSTOMER_ID", "PURCHASE_DAYS", F.col("OAD").cast("int"))


def snapshot_coverage(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Share of current anchors that find their monthly snapshot, per snapshot table and period.

    Anchors are the distinct (customer, address, period) keys of the feature
    table, which before its snapshot joins has one row for each. They are counted
    per address and period, and the snapshots are reduced to one row per address
    and period that tells which tables have it, so the join needs no further
    shuffle and repeated snapshot keys do not inflate the counts.
    """
    as_of = as_date(as_of)
    tables = load_sources(spark, source_dir)
    low, high = feature_day_bounds(as_of)
    anchors = ft.attach_address(ft.trailing_features(daily_sales(tables, low, high), as_of), tables["customer_address"])
    counted = anchors.filter(F.col("ADDRESS_ID").isNotNull()).groupBy("ADDRESS_ID", "FP").agg(F.count(F.lit(1)).alias("ANCHORS"))
    plow, phigh = ft.period_bounds(as_of)
    snap_keys = None
    for name in ft.SNAPSHOT_TABLES:
        part = (
            tables[name]
            .filter(F.col("fiscal_period_name").between(plow, phigh))
            .select(
                F.lit(name).alias("SNAPSHOT"),
                F.col("address_guid").alias("ADDRESS_ID"),
                F.col("fiscal_period_name").alias("FP"),
            )
        )
        snap_keys = part if snap_keys is None else snap_keys.unionByName(part)
    found = snap_keys.groupBy("ADDRESS_ID", "FP").agg(
        *[F.bool_or(F.col("SNAPSHOT") == name).alias(name) for name in ft.SNAPSHOT_TABLES]
    )
    per_fp = counted.join(found, ["ADDRESS_ID", "FP"], "left").groupBy("FP").agg(
        F.sum("ANCHORS").alias("ANCHORS"),
        *[F.sum(F.when(F.col(name), F.col("ANCHORS")).otherwise(0)).alias(name) for name in ft.SNAPSHOT_TABLES],
    )
    long = per_fp.unpivot(["FP", "ANCHORS"], list(ft.SNAPSHOT_TABLES), "SNAPSHOT", "MATCHED")
    return long.select(
        "SNAPSHOT",
        "FP",
        "ANCHORS",
        F.col("MATCHED").cast("long").alias("MATCHED"),
        (F.col("MATCHED") / F.col("ANCHORS")).alias("MATCH_RATE"),
    )


TRANSACTION_CHECKS = ("future", "format", "gross", "type", "unlinked", "ok")


def validate_transactions(
    spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, quarantine: str = "transactions_quarantine"
) -> DataFrame:
    """Count sales rows by their first failed rule and write the failures to a quarantine table.

    Rules, in order: booked after ``as_of``; format not 1; gross sales NULL;
    type code not exactly S or M; no link to a known customer. The link check
    is a left join to the distinct linked ids (an existence test that keeps
    every sales row, repeats included). One pass: the per-rule counts are
    observed while the failing rows are written.
    """
    as_of = as_date(as_of)
    tables = load_sources(spark, source_dir, SALES_TABLES)
    linked = (
        tables["txn_customer"].filter(F.col("customer_id") > 0).select(F.col("trans_id").alias("_linked")).distinct()
    )
    txns = tables["transactions"]
    checked = txns.join(linked, txns["transaction_guid"] == linked["_linked"], "left").withColumn(
        "REASON",
        F.when(F.col("transaction_booked_date") > F.lit(as_of), "future")
        .when(F.col("concept_format_id").isNull() | (F.col("concept_format_id") != 1), "format")
        .when(F.col("gross_sales").isNull(), "gross")
        .when(~F.coalesce(F.col("sales_transaction_type_code").isin("S", "M"), F.lit(False)), "type")
        .when(F.col("_linked").isNull(), "unlinked")
        .otherwise("ok"),
    ).drop("_linked")
    counts = Observation("transaction_checks")
    observed = checked.observe(counts, *[F.count_if(F.col("REASON") == r).alias(r) for r in TRANSACTION_CHECKS])
    replace_table(observed.filter(F.col("REASON") != "ok"), quarantine)
    found = counts.get
    log.info("transaction checks: %s", found)
    rows = [(r, int(found[r])) for r in TRANSACTION_CHECKS if found.get(r)]
    return spark.createDataFrame(rows, "REASON string, ROWS long")
