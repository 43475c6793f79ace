"""Monthly recency, frequency and money deciles of addresses, from daily sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.operators.features import valid_addresses
from rebuy.operators.ordered import running_totals

#: Calendar months that a period looks back over, its own included.
MONTHS = 12


def _month(day: str) -> Column:
    """Months since year 0, so that periods are plain numbers."""
    return F.year(day) * 12 + F.month(day) - 1


def period_numbers(periods: Sequence[str]) -> list[int]:
    """Periods named ``yyyyPmm`` as months since year 0."""
    return [int(p[:4]) * 12 + int(p[5:]) - 1 for p in periods]


def latest_months(months: DataFrame) -> DataFrame:
    """The latest of an address's ``months`` for every ``period`` that has one in its twelve months.

    Each month stands for the periods before the address's next one, so there is
    one row per address and period, not a copy of each month for twelve periods.
    """
    following = F.lead("month").over(Window.partitionBy("address_guid").orderBy("month"))
    until = months.withColumn("_until", F.least(following - 1, F.col("month") + MONTHS - 1))
    return until.withColumn("period", F.explode(F.sequence("month", "_until"))).drop("_until")


def address_activity(daily: DataFrame, addresses: DataFrame, periods: Sequence[str]) -> DataFrame:
    """RECENCY_DAYS, FREQUENCY and MONETARY of every address and period with sales in the period's twelve months.

    Periods end with a month, so days are summed by month first, and a window
    adds up the twelve months of each period. Days move once, by address.
    """
    lives = valid_addresses(addresses).select(F.col("customer_id").alias("CUSTOMER_ID"), F.col("address_id").alias("address_guid"))
    days = daily.join(lives, "CUSTOMER_ID").groupBy("address_guid", "DAY").agg(F.sum("SALES").alias("SALES")).repartition("address_guid")
    months = days.groupBy("address_guid", _month("DAY").alias("month")).agg(F.max("DAY").alias("last"), F.count("*").alias("days"), F.sum("SALES").alias("sales"))
    year_before = Window.partitionBy("address_guid").orderBy("period").rangeBetween(1 - MONTHS, 0)
    own = F.col("period") == F.col("month")
    summed = latest_months(months).select(
        "address_guid",
        "period",
        "last",
        F.sum(F.when(own, F.col("days"))).over(year_before).alias("FREQUENCY"),
        F.sum(F.when(own, F.col("sales"))).over(year_before).alias("sales"),
    )
    seen = summed.filter(F.col("period").isin(period_numbers(periods)))
    year, month = F.floor(F.col("period") / 12).cast("int"), (F.col("period") % 12 + 1).cast("int")
    return seen.select(
        "address_guid",
        F.concat(year.cast("string"), F.lit("P"), F.lpad(month.cast("string"), 2, "0")).alias("fiscal_period_name"),
        F.datediff(F.last_day(F.make_date(year, month, F.lit(1))), "last").alias("RECENCY_DAYS"),
        "FREQUENCY",
        F.coalesce("sales", F.lit(0)).cast("decimal(28,2)").alias("MONETARY"),
    )


def _decile(better: Column, rows: Column) -> Column:
    return (1 + F.floor(10 * better / rows)).cast("long")


def _few_values(df: DataFrame, column: str, order: Column, name: str) -> DataFrame:
    """Deciles of a column with at most some hundred values a period: ranked as counts, which are then broadcast."""
    counts = df.groupBy("fiscal_period_name", column).agg(F.count("*").alias("n"))
    better = Window.partitionBy("fiscal_period_name").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = F.sum("n").over(Window.partitionBy("fiscal_period_name"))
    deciles = counts.select("fiscal_period_name", column, _decile(F.coalesce(F.sum("n").over(better), F.lit(0)), rows).alias(name))
    return df.join(F.broadcast(deciles), ["fiscal_period_name", column])


def rfm_deciles(activity: DataFrame) -> DataFrame:
    """Add the deciles within each period, 1 for the best; rows with equal values share one.

    Amounts have as many values as there are rows, so they are ranked in ranges of their
    order, spread over many tasks.
    """
    amounts = activity.groupBy("fiscal_period_name", "MONETARY").agg(F.count("*").alias("n"))
    ranked = running_totals(amounts, "MONETARY", ["n"], ["fiscal_period_name"], descending=True)
    money = ranked.select("fiscal_period_name", "MONETARY", _decile(F.col("_cum_n") - F.col("n"), F.col("_total_n")).alias("MONETARY_DECILE"))
    out = _few_values(activity, "RECENCY_DAYS", F.asc("RECENCY_DAYS"), "RECENCY_DECILE")
    out = _few_values(out, "FREQUENCY", F.desc("FREQUENCY"), "FREQUENCY_DECILE")
    out = out.join(money, ["fiscal_period_name", "MONETARY"])
    out = out.withColumn("_sum", F.col("RECENCY_DECILE") + F.col("FREQUENCY_DECILE") + F.col("MONETARY_DECILE"))
    out = _few_values(out, "_sum", F.asc("_sum"), "RFM_DECILE")
    return out.select("address_guid", "fiscal_period_name", "RECENCY_DAYS", "FREQUENCY", "MONETARY", "RECENCY_DECILE", "FREQUENCY_DECILE", "MONETARY_DECILE", "RFM_DECILE")
