"""Scans of source tables and user SQL as pipeline input.

Source tables live either in the catalog (``spark.table``) or as files under a
folder, one ``<name>.parquet`` per table. The raw tables are read with their
declared schemas, so a producer that drifts a type fails loudly at the scan
instead of deep inside a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 2)

# Declared schemas of the raw tables the feature job consumes.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "transactions": T.StructType(
        [
            T.StructField("transaction_guid", T.LongType()),
            T.StructField("transaction_booked_date", T.DateType()),
            T.StructField("sales", _MONEY),
            T.StructField("coupon_expense", _MONEY),
            T.StructField("gross_sales", _MONEY),
            T.StructField("concept_format_id", T.IntegerType()),
            T.StructField("sales_transaction_type_code", T.StringType()),
            T.StructField("load_ts", T.TimestampType()),
        ]
    ),
    "txn_customer": T.StructType(
        [T.StructField("trans_id", T.LongType()), T.StructField("customer_id", T.LongType())]
    ),
    "customer_address": T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("address_id", T.LongType()),
            T.StructField("customer_purge_ind", T.StringType()),
        ]
    ),
    "address_seasonality": T.StructType(
        [
            T.StructField("address_guid", T.LongType()),
            T.StructField("fiscal_period_name", T.StringType()),
            T.StructField("buys_q_03", T.LongType()),
            T.StructField("coupon_q_03", T.LongType()),
        ]
    ),
    "address_promo_history": T.StructType(
        [
            T.StructField("address_guid", T.LongType()),
            T.StructField("fiscal_period_name", T.StringType()),
            T.StructField("ph_pfreq90d", T.LongType()),
            T.StructField("ph_cfreq90d", T.LongType()),
            T.StructField("ph_redeem90d", T.LongType()),
            T.StructField("ph_mredeem90d", T.LongType()),
            T.StructField("ph_mcpsale90d", T.DoubleType()),
        ]
    ),
    "address_rfm": T.StructType(
        [
            T.StructField("address_guid", T.LongType()),
            T.StructField("fiscal_period_name", T.StringType()),
            T.StructField("instore_rfm_decile", T.LongType()),
            T.StructField("ecom_recency_decile", T.LongType()),
            T.StructField("offcoupon_rfm_decile", T.LongType()),
        ]
    ),
    "address_shopping_metrics": T.StructType(
        [
            T.StructField("address_guid", T.LongType()),
            T.StructField("fiscal_period_name", T.StringType()),
            T.StructField("number_of_product_groups_purchased", T.LongType()),
            T.StructField("number_of_periods_purchased", T.LongType()),
            T.StructField("pct_transactions_on_markdowns_discounts", T.DoubleType()),
        ]
    ),
    "address_demographics": T.StructType(
        [
            T.StructField("address_guid", T.LongType()),
            T.StructField("fiscal_period_name", T.StringType()),
            *[
                T.StructField(name, T.IntegerType())
                for name in (
                    "presence_of_child_y",
                    "presence_of_child_n",
                    "marital_stat_m",
                    "marital_stat_s",
                    "edu_1st_1",
                    "edu_1st_2",
                    "edu_1st_3",
                    "edu_1st_4",
                )
            ],
        ]
    ),
}


def _is_path(source: str) -> bool:
    return "/" in source or "://" in source or source.startswith(".")


def read_table(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    columns: Iterable[str] | None = None,
    schema: T.StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan a catalog table or a path, optionally projecting a column list.

    A name without a path separator is looked up in the catalog; anything else
    is loaded with ``fmt`` (``parquet``, ``orc``, ``csv``, ``json`` or any
    installed connector). The projection is declared, so Catalyst prunes the
    scan to the listed columns.
    """
    if _is_path(source):
        reader = spark.read.format(fmt).options(**dict(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(source)
    else:
        df = spark.table(source)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_source(
    spark: SparkSession, source_dir: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema, if it has one."""
    return read_table(
        spark,
        f"{source_dir.rstrip('/')}/{name}.parquet",
        columns=columns,
        schema=SOURCE_SCHEMAS.get(name),
    )


def register_sources(spark: SparkSession, source_dir: str, names: Iterable[str]) -> None:
    """Register each named table under ``source_dir`` as a temporary view for user SQL."""
    for name in names:
        read_source(spark, source_dir, name).createOrReplaceTempView(name)


def read_query(spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Any user SQL as pipeline input, with named parameters bound safely (``:name``)."""
    return spark.sql(sql, args=dict(args) if args else None)
