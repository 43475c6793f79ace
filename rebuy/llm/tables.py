"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rebuy.sources.store import run_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table in the shared folder and read back.

    The lineage ends at the written files, so the loss of an executor costs
    only the tasks that were running on it.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
