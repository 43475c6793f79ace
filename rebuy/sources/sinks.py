"""Sinks: catalog tables replaced whole or by partition, the scores table and CSV export.

Tables are ordinary Parquet tables of the session's catalog, so any tool reads
them by name. Their files lie in the cluster's shared folder. A catalog that
ends with its session, as a local one does, finds them there again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.sources.store import output_path, run_path

# Write modes of the scores table.
_MODES = ("append", "replace", "fail")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back.

    Several sinks can then share one run of the plan, and a lost executor costs a re-read.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> DataFrame:
    """The catalog table ``name``, defined first if the catalog doesn't know it; partition columns come last.

    An overwrite of a partitioned table replaces only the partitions that it writes.
    """
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitions = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        path = output_path(spark, f"tables/{name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitions} LOCATION '{path}'")
        if partition_by:
            # Appending nothing makes the folder, which the search for earlier partitions needs.
            spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """``CREATE OR REPLACE TABLE name AS``; returns the rows written, which later runs don't touch.

    The rows are computed before the old ones go, so a run that fails leaves the table as it was.
    """
    spark, rows = df.sparkSession, stage(df, name)
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in df.schema]:
        spark.sql(f"DROP TABLE {name}")  # only the definition: the files are outside the catalog's own folder
    open_table(spark, name, df.schema)
    rows.write.insertInto(name, overwrite=True)
    return rows


def replace_partitions(df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` to the partitioned table ``name``; partitions that it has no rows for stay.

    Spark swaps the partitions in when all rows are written, so a rerun leaves the table as one run does.
    """
    columns = [F.col(f"`{c}`") for c in df.columns if c not in partition_by]
    rows = df.select(*columns, *partition_by)
    open_table(df.sparkSession, name, rows.schema, partition_by)
    rows.write.insertInto(name, overwrite=True)


def upsert(df: DataFrame, name: str, key: str, merge: Callable[[DataFrame], DataFrame], buckets: int = 16) -> DataFrame:
    """Fold ``df`` into a table kept in ``buckets`` partitions by ``key``, and return the table.

    ``merge`` turns old and new rows of a key into its current ones. It must give
    the same rows when ``df`` is folded in twice, which makes reruns harmless.
    Buckets without new rows are not touched.
    """
    spark = df.sparkSession
    delta = stage(df.withColumn("BUCKET", F.pmod(F.hash(key), F.lit(buckets))), name)
    table = open_table(spark, name, delta.schema, ["BUCKET"])
    touched = [r["BUCKET"] for r in delta.select("BUCKET").distinct().collect()]
    merged = merge(table.filter(F.col("BUCKET").isin(touched)).unionByName(delta)) if touched else delta
    replace_partitions(merged, name, ["BUCKET"])
    return spark.table(name).drop("BUCKET")


def format_scores(df: DataFrame, *keep: str) -> DataFrame:
    """Cast to the scores table schema: id long, purchase timestamp_ntz, decile long, P double; after the columns to ``keep``."""
    return df.select(
        *keep,
        F.col("CUSTOMER_ID").cast("long").alias("CUSTOMER_ID"),
        F.col("PREVIOUS_PURCHASE").cast("timestamp_ntz").alias("PREVIOUS_PURCHASE"),
        F.col("DECILE").cast("long").alias("DECILE"),
        F.col("P").cast("double").alias("P"),
    )


def write_scores(df: DataFrame, table: str, if_exists: str = "append", as_of: dt.date | None = None) -> None:
    """Write scores with the fixed four-column schema to the catalog table ``table``.

    With ``as_of`` the table is partitioned by that day (``AS_OF``), and a write
    concerns only its own day. ``append`` (the default) adds rows on every run, so
    a rerun duplicates them; ``replace`` is the repeatable mode; ``fail`` refuses
    where rows exist.
    """
    if if_exists not in _MODES:
        raise ValueError(f"if_exists must be one of {sorted(_MODES)}, got {if_exists!r}")
    scores, days = format_scores(df), []
    if as_of is not None:
        scores, days = scores.withColumn("AS_OF", F.lit(as_of).cast("date")), ["AS_OF"]
    stored = open_table(df.sparkSession, table, scores.schema, days)
    if if_exists == "fail" and not (stored.filter(F.col("AS_OF") == F.lit(as_of)) if days else stored).isEmpty():
        raise FileExistsError(f"scores table {table} already has rows")
    scores.write.insertInto(table, overwrite=if_exists == "replace")


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header line and no index column, one file per partition, in the new folder ``path``."""
    df.write.option("header", "true").csv(path)
    return path
