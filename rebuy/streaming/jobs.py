"""Structured Streaming jobs that keep daily spend, anchors and scores current.

Sales rows are read as a file stream (in load order) and joined to the static
customer links. Sums and scores of a micro-batch are a partition of their table,
named by the batch id: a batch replayed after a restart replaces its own partition,
so rows are neither lost nor counted twice, and late rows simply update their own
day. Latest purchases are folded into one row per customer, which replays don't
change. No watermark is needed because no state is kept in the stream: the table
is the state.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.constants import DEFAULT_AS_OF
from rebuy.functions.columns import period_key
from rebuy.operators import features as ft
from rebuy.operators.scoring import score_rows, scores_table
from rebuy.plans.scoring import load_forest
from rebuy.sources.sinks import open_table, replace_partitions, upsert
from rebuy.sources.store import output_path
from rebuy.sources.tables import SOURCE_SCHEMAS, read_source

_SUM = "decimal(28,2)"
#: New files that one micro-batch takes.
FILES_PER_BATCH = 1000


def source_key(source_dir: str) -> str:
    """A short stable name for a source folder, so each source keeps its own tables and checkpoints."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def _locations(spark: SparkSession, name: str, source_dir: str, table: str | None, checkpoint: str | None):
    """The table and the checkpoint of a stream; each table has its own, so both describe the same progress."""
    table = table or f"{name}_{source_key(source_dir)}"
    return table, checkpoint or output_path(spark, f"checkpoints/{table}")


def _by_batch(stream: DataFrame, table: str, checkpoint: str, shape: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Write ``shape`` of every micro-batch as a partition of ``table``; returns the table."""
    open_table(stream.sparkSession, table, shape(stream).withColumn("BATCH", F.lit(0).cast("long")).schema, ["BATCH"])

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(shape(batch).withColumn("BATCH", F.lit(batch_id).cast("long")), table, ["BATCH"])

    _run(stream, write, checkpoint)
    return stream.sparkSession.table(table).drop("BATCH")


def sales_stream(spark: SparkSession, source_dir: str, table: str = "transactions") -> DataFrame:
    """Sales rows as a stream with the declared schema."""
    return table_stream(spark, source_dir, table, SOURCE_SCHEMAS[table])


def table_stream(spark: SparkSession, source_dir: str, table: str, schema) -> DataFrame:
    """``table`` in ``source_dir`` as a stream, be it stored as files or as folders of files."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")
    )


def _run(stream: DataFrame, fold, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_daily(parts: DataFrame) -> DataFrame:
    """Add up the per-(customer, day) totals of all batches."""
    return (
        parts.groupBy("CUSTOMER_ID", "DAY")
        .agg(
            F.sum("SALES").cast(_SUM).alias("SALES"),
            F.sum("COUPON_EXPENSE").cast(_SUM).alias("COUPON_EXPENSE"),
            F.sum("TXN_ROWS").alias("TXN_ROWS"),
        )
    )


def stream_daily_rollup(
    spark: SparkSession, source_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep per-customer daily spend current as sales rows load, late rows included."""
    table, checkpoint = _locations(spark, "daily_totals", source_dir, table, checkpoint)
    links = read_source(spark, source_dir, "txn_customer")
    return merge_daily(_by_batch(ft.customer_sales(sales_stream(spark, source_dir), links), table, checkpoint, ft.daily_rollup))


def stream_latest_purchase(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    table: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Keep each customer's latest qualifying day in the year before ``as_of``; every ``as_of`` has its own state."""
    table, checkpoint = _locations(spark, f"latest_purchases_{as_of:%Y%m%d}", source_dir, table, checkpoint)
    links = read_source(spark, source_dir, "txn_customer")
    paired = ft.active_window(ft.customer_sales(sales_stream(spark, source_dir), links), as_of)

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("CUSTOMER_ID", "BUCKET").agg(F.max("PREVIOUS_PURCHASE").alias("PREVIOUS_PURCHASE"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("CUSTOMER_ID").agg(F.max("DAY").alias("PREVIOUS_PURCHASE"))
        upsert(newest, table, "CUSTOMER_ID", latest)

    _run(paired, fold, checkpoint)
    schema = T.StructType.fromDDL("CUSTOMER_ID long, PREVIOUS_PURCHASE date, BUCKET int")
    current = open_table(spark, table, schema, ["BUCKET"])
    return current.select("CUSTOMER_ID", "PREVIOUS_PURCHASE", period_key("PREVIOUS_PURCHASE").alias("FP"))


def stream_score_extract(
    spark: SparkSession, source_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Score feature rows as they arrive and append them to the scores table exactly once."""
    table, checkpoint = _locations(spark, "stream_scores", source_dir, table, checkpoint)
    model = load_forest(spark, source_dir)
    rows = table_stream(spark, source_dir, "cohort_extract", read_source(spark, source_dir, "cohort_extract").schema)
    return _by_batch(scores_table(score_rows(rows, model)), table, checkpoint)
