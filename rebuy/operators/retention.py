"""How soon customers return: the Kaplan-Meier estimate over waits between purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchase_waits(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """(DAYS, RETURNED) for every purchase day up to ``as_of``: the wait for the next one, or until ``as_of`` if none came."""
    next_day = F.lead("DAY").over(Window.partitionBy("CUSTOMER_ID").orderBy("DAY"))
    days = daily.filter(F.col("DAY") <= F.lit(as_of)).select("DAY", next_day.alias("_next"))
    return days.select(F.datediff(F.coalesce("_next", F.lit(as_of)), "DAY").alias("DAYS"), F.col("_next").isNotNull().alias("RETURNED"))


def return_curve(waits: DataFrame) -> DataFrame:
    """Per length at which waits end in a return: waits AT_RISK, RETURNS, and the share NOT_RETURNED by then.

    An open wait counts as at risk for as long as it has lasted, so recent
    purchases don't look like lost customers. The waits are counted by length
    first; the windows run over one row per day of the sales history.
    """
    counts = waits.groupBy("DAYS").agg(F.count("*").alias("_waits"), F.count_if("RETURNED").alias("RETURNS"))
    this_or_longer = Window.orderBy(F.desc("DAYS")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("AT_RISK", F.sum("_waits").over(this_or_longer)).filter("RETURNS > 0")
    up_to_this = Window.orderBy("DAYS").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stayed_away = F.product(1 - F.col("RETURNS") / F.col("AT_RISK")).over(up_to_this)
    return at_risk.select("DAYS", "AT_RISK", "RETURNS", stayed_away.alias("NOT_RETURNED"))
