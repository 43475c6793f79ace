"""Batch scoring jobs: daily customer scoring, extract scoring, campaign scoring.

Each run stages its scores once under a run-specific path, then feeds the
scores table, the CSV export and the summary from that staged copy, so the
forest runs once per row however many sinks there are.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.constants import DEFAULT_AS_OF, SCORE_COLUMNS
from rebuy.functions.cleaning import preprocess
from rebuy.operators.explanation import explain
from rebuy.operators.forest import ForestModel
from rebuy.operators.scoring import ID_COLUMNS, score_rows, score_summary, scores_table
from rebuy.plans.features import as_date, build_feature_history, build_feature_table, load_sources
from rebuy.sources.sinks import format_scores, replace_partitions, replace_table, stage, write_csv, write_scores
from rebuy.sources.store import run_path
from rebuy.sources.tables import read_query, read_source, register_sources

log = logging.getLogger(__name__)


def load_forest(spark: SparkSession, source_dir: str, name: str = "forest_nodes") -> ForestModel:
    """The frozen scoring forest stored as a node table."""
    return ForestModel.from_table(read_source(spark, source_dir, name))


def publish_scores(
    spark: SparkSession,
    scores: DataFrame,
    name: str,
    table: str | None = None,
    csv: str | None = None,
    if_exists: str = "append",
    as_of: dt.date | None = None,
) -> DataFrame:
    """Stage ``scores`` once, then write the scores table and CSV and log a summary.

    ``table`` is a catalog table (default ``<name>_scores``), ``csv`` a folder that doesn't exist yet.

    Returns the staged scores of this run (not the whole appended table), so a
    rerun returns the same rows.
    """
    staged = stage(scores_table(scores), name)
    write_scores(staged, table or f"{name}_scores", if_exists, as_of)
    write_csv(staged, csv or run_path(spark, f"{name}_scores_csv"))
    summary = score_summary(staged).first()
    log.info(
        "%s: rows=%s mean_p=%s decile_10_rows=%s decile_1_rows=%s",
        name,
        summary["ROWS"],
        summary["MEAN_P"],
        summary["DECILE_10_ROWS"],
        summary["DECILE_1_ROWS"],
    )
    return staged


def score_cohort_extract(
    spark: SparkSession,
    source_dir: str,
    table: str | None = None,
    csv: str | None = None,
    if_exists: str = "append",
) -> DataFrame:
    """Clean and score a delivered feature extract with the frozen forest; publish the scores."""
    model = load_forest(spark, source_dir)
    scored = score_rows(read_source(spark, source_dir, "cohort_extract"), model)
    return publish_scores(spark, scored, "cohort_extract", table, csv, if_exists)


def explain_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the extract with its score and how much each model feature raises or lowers it."""
    return explain(preprocess(read_source(spark, source_dir, "cohort_extract")), load_forest(spark, source_dir), ID_COLUMNS)


def score_customers(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    features: str = "customer_features",
    table: str | None = None,
    csv: str | None = None,
    if_exists: str = "append",
) -> DataFrame:
    """The daily job: build features at ``as_of``, replace the feature table, clean, score, publish.

    The scores table is partitioned by ``as_of``: ``if_exists="replace"`` replaces that day alone.
    """
    as_of = as_date(as_of)
    model = load_forest(spark, source_dir)
    feature_table = replace_table(build_feature_table(load_sources(spark, source_dir), as_of), features)
    return publish_scores(spark, score_rows(feature_table, model), "customers", table, csv, if_exists, as_of)


def month_ends(last: dt.date, months: int) -> list[dt.date]:
    """The last days of ``months`` months up to that of ``last``, ascending."""
    firsts = [divmod(last.year * 12 + last.month - i, 12) for i in range(months)]
    return sorted(dt.date(y, m + 1, 1) - dt.timedelta(days=1) for y, m in firsts)


def backfill_scores(
    spark: SparkSession,
    source_dir: str,
    days: Sequence[dt.date] = tuple(month_ends(DEFAULT_AS_OF, 12)),
    table: str = "score_history",
    missing_only: bool = False,
) -> DataFrame:
    """Score all customers as of each of ``days`` into one history table, and return those days of it.

    Raw sales are read once and rolled up to customer days. A customer who buys
    nothing from one of ``days`` to the next keeps the same latest purchase, whose
    features and score are then computed once for all of these days. Every day is
    a partition (``AS_OF``) of its own, so a run replaces only its days. After a
    stop, ``missing_only`` scores those that the table lacks.
    """
    days = sorted({as_date(d) for d in days})
    model = load_forest(spark, source_dir)
    tables = load_sources(spark, source_dir)
    wanted = days
    if missing_only and spark.catalog.tableExists(table):
        stored = {r["AS_OF"] for r in spark.table(table).select("AS_OF").distinct().collect()}
        wanted = [d for d in days if d not in stored]
    if wanted:
        scored = score_rows(build_feature_history(tables, wanted), model)
        replace_partitions(format_scores(scored.withColumn("AS_OF", F.explode("AS_OF")), "AS_OF"), table, ["AS_OF"])
    return spark.table(table).filter(F.col("AS_OF").isin(days)).select("AS_OF", *SCORE_COLUMNS)


LATEST_COHORT_SQL = "SELECT * FROM cohort_extract WHERE COHORT = :cohort"


def score_query(
    spark: SparkSession,
    source_dir: str,
    sql: str,
    args: Mapping[str, Any] | None = None,
    tables: tuple[str, ...] = ("cohort_extract",),
    table: str | None = None,
    csv: str | None = None,
    if_exists: str = "replace",
) -> DataFrame:
    """Score the rows a user SQL query selects over the registered tables."""
    register_sources(spark, source_dir, tables)
    model = load_forest(spark, source_dir)
    scored = score_rows(read_query(spark, sql, args), model)
    return publish_scores(spark, scored, "campaign", table, csv, if_exists)


def score_latest_cohort(spark: SparkSession, source_dir: str, cohort: str = "2021-07") -> DataFrame:
    """Score the newest, not yet labelled cohort for campaign targeting (replaces the campaign table)."""
    return score_query(spark, source_dir, LATEST_COHORT_SQL, {"cohort": cohort})
