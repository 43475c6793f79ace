"""Upserts and incremental refreshes driven by load time.

``dedupe_transactions`` keeps one current row per sale (the latest delivered
version) and upserts it into the current-transactions table.
``refresh_features_incremental`` rebuilds feature rows only for customers
touched by each new load and adds them to the feature table as its newest part.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.constants import DEFAULT_AS_OF
from rebuy.operators.features import SNAPSHOT_TABLES, attach_customer, feature_rows, period_bounds, qualifies, trailing_features
from rebuy.plans.features import build_feature_table, feature_day_bounds, load_sources
from rebuy.sources.sinks import open_table, replace_partitions, stage, upsert
from rebuy.sources.tables import read_source
from rebuy.streaming.jobs import source_key

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def latest_versions(txns: DataFrame, key: str = "transaction_guid", order: str = "load_ts", flag: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, all columns unchanged.

    A top-1 window per key; Spark applies the group limit within each
    partition before the shuffle, so re-deliveries collapse map-side.
    Rows equal in (key, order) are identical, so ties need no tie-break.
    With ``flag``, all rows stay, and that column tells which of them are the latest.
    """
    latest_first = Window.partitionBy(key).orderBy(F.col(order).desc())
    if flag:
        return txns.withColumn(flag, F.row_number().over(latest_first) == 1)
    return txns.withColumn("_version", F.row_number().over(latest_first)).filter(F.col("_version") == 1).drop("_version")


def dedupe_transactions(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Merge re-delivered and restated sales into one current row each; upsert the table of current sales.

    Old and new rows are merged by the same latest-version rule, so rerunning
    after a stop produces the same rows.
    """
    incoming = latest_versions(read_source(spark, source_dir, "transactions"))
    return upsert(incoming, table or f"current_transactions_{source_key(source_dir)}", "transaction_guid", latest_versions)


def load_cuts(txns: DataFrame, loads: int) -> list[dt.datetime]:
    """Upper load-time bounds splitting the table into about ``loads`` successive loads."""
    probs = [i / loads for i in range(1, loads)]
    row = txns.agg(
        F.percentile_approx(F.unix_micros("load_ts"), probs, 1000).alias("q"), F.unix_micros(F.max("load_ts")).alias("hi")
    ).first()
    if row["hi"] is None:
        return []
    return [_EPOCH + dt.timedelta(microseconds=v) for v in sorted({*(row["q"] or []), row["hi"]})]


def sales_by_load(tables: dict[str, DataFrame], done: dt.datetime | None, cuts: Sequence[dt.datetime], as_of: dt.date) -> DataFrame:
    """Daily sales of the customers whom loads after ``done`` touch, split by the load that brought them (``LOADED_TO``).

    Sales that features at ``as_of`` don't count have no ``DAY`` or amounts, but touch their customer too.
    """
    low, high = feature_day_bounds(as_of)
    txns = tables["transactions"].filter(F.col("load_ts") <= F.lit(cuts[-1]))
    links = tables["txn_customer"].filter(F.col("customer_id") > 0)
    if done is not None:
        new = txns.filter(F.col("load_ts") > F.lit(done))
        touched = attach_customer(new.select("transaction_guid"), links).select("customer_id").distinct()
        links = links.join(touched, "customer_id", "left_semi")
    counts = qualifies() & F.col("transaction_booked_date").between(F.lit(low), F.lit(high))
    bounds = ([] if done is None else [done]) + list(cuts)
    loaded = txns.select(
        "transaction_guid",
        F.coalesce(*[F.when(F.col("load_ts") <= F.lit(b), F.lit(_micros(b))) for b in bounds]).alias("LOADED_TO"),
        F.when(counts, F.col("transaction_booked_date")).alias("DAY"),
        F.when(counts, F.col("sales")).alias("sales"),
        F.when(counts, F.col("coupon_expense")).alias("coupon_expense"),
    )
    paired = attach_customer(loaded, links).withColumnRenamed("customer_id", "CUSTOMER_ID")
    return paired.groupBy("CUSTOMER_ID", "DAY", "LOADED_TO").agg(F.sum("sales").alias("SALES"), F.sum("coupon_expense").alias("COUPON_EXPENSE"))


def anchors_by_load(sales: DataFrame, done: dt.datetime | None, as_of: dt.date) -> DataFrame:
    """Anchors of the customers whom each load after ``done`` touches, from all their sales loaded by then.

    A sale is repeated only for the later loads that touch its customer, after the
    one shuffle by customer.
    """
    touching = F.collect_set("LOADED_TO").over(Window.partitionBy("CUSTOMER_ID"))
    after = F.lit(_micros(done or _EPOCH.replace(year=1)))
    counted_in = F.filter("_touching", lambda load: (load >= F.col("_brought")) & (load > after))
    sales = sales.withColumn("_touching", touching).withColumnRenamed("LOADED_TO", "_brought").withColumn("LOADED_TO", F.explode(counted_in))
    daily = sales.groupBy("CUSTOMER_ID", "LOADED_TO", "DAY").agg(F.sum("SALES").alias("SALES"), F.sum("COUPON_EXPENSE").alias("COUPON_EXPENSE"))
    return trailing_features(daily, as_of, by=("CUSTOMER_ID", "LOADED_TO"))


def refresh(table: str, tables: dict[str, DataFrame], done: dt.datetime | None, cuts: Sequence[dt.datetime], as_of: dt.date) -> None:
    """Write the rows of customers touched by each load after ``done`` as a partition of ``table``, oldest load first.

    Loads that wait together share one pass over the sales and the snapshots. Each is
    still committed by itself and in order, so a stop leaves the table at a whole load.
    """
    anchors = anchors_by_load(sales_by_load(tables, done, cuts, as_of), done, as_of)
    snapshots = {name: tables[name] for name in SNAPSHOT_TABLES}
    rebuilt = stage(feature_rows(anchors, tables["customer_address"], snapshots, period_bounds(as_of), extra=("LOADED_TO",)), "refreshed_features")
    for cut in cuts:
        replace_partitions(rebuilt.filter(F.col("LOADED_TO") == _micros(cut)), table, ["LOADED_TO"])


def _micros(moment: dt.datetime) -> int:
    return (moment - _EPOCH) // dt.timedelta(microseconds=1)


def current_features(rows: DataFrame) -> DataFrame:
    """The feature rows that the latest refresh of each customer wrote."""
    latest = F.max("LOADED_TO").over(Window.partitionBy("CUSTOMER_ID"))
    return rows.withColumn("_latest", latest).filter("LOADED_TO = _latest").drop("_latest", "LOADED_TO")


def refresh_features_incremental(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    loads: int = 4,
    table: str | None = None,
) -> DataFrame:
    """Apply the loads not yet processed, one commit each, resuming after the last complete one.

    A commit writes only the customers that its load touched, as a partition of
    their own; ``current_features`` gives each customer's newest rows. Every
    ``as_of`` has a table of its own, as a new day moves every customer's window.
    """
    tables = load_sources(spark, source_dir)
    table = table or f"features_by_load_{source_key(source_dir)}_{as_of:%Y%m%d}"
    nothing = build_feature_table(tables, as_of).limit(0).withColumn("LOADED_TO", F.lit(0).cast("long"))
    newest = open_table(spark, table, nothing.schema, ["LOADED_TO"]).agg(F.max("LOADED_TO")).first()[0]
    done = None if newest is None else _EPOCH + dt.timedelta(microseconds=newest)
    waiting = [cut for cut in load_cuts(tables["transactions"], loads) if done is None or cut > done]
    if waiting:
        refresh(table, tables, done, waiting, as_of)
    return current_features(spark.table(table))
