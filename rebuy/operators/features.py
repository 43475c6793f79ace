"""Point-in-time customer features from raw sales, links, addresses and snapshots.

Plan shape (see ``build_feature_table``):

1. Qualifying sales are joined to their customer links on the transaction id
   (shuffle on a near-unique key, so no skew) and rolled up to one row per
   (customer, day) with a partial aggregate before the shuffle. A house
   account holding a tenth of all links becomes at most one row per day.
2. The anchor (latest day in the active year) and the trailing six-month sums
   come from one window over the small daily table, partitioned by customer;
   the aggregate that follows reuses that partitioning.
3. The address join is on customer; the five snapshot joins share one
   partitioning on (address, period), so the left side shuffles once.
   Rows without an address get a spread-out negative key that can never match,
   instead of all landing in one NULL-key task.

Date bounds implied by ``as_of`` are added as explicit filters so they reach
the Parquet scan of the transactions table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.constants import FREQUENCY_CAP, HORIZON_DAYS, UNKNOWN_CODE
from rebuy.functions.columns import decode_flags, period_key

# Snapshot tables and the model names of the measures taken from each.
SNAPSHOT_MEASURES: dict[str, dict[str, str]] = {
    "address_seasonality": {"buys_q_03": "BUYS_Q_03", "coupon_q_03": "COUPON_Q_03"},
    "address_promo_history": {
        "ph_pfreq90d": "PH_PFREQ90D",
        "ph_cfreq90d": "PH_CFREQ90D",
        "ph_mredeem90d": "PH_MREDEEM90D",
    },
    "address_rfm": {
        "instore_rfm_decile": "INSTORE_RFM_DECILE",
        "ecom_recency_decile": "ECOM_R_DECILE",
        "offcoupon_rfm_decile": "OFFCOUPON_RFM_DECILE",
    },
    "address_shopping_metrics": {
        "number_of_product_groups_purchased": "NUM_PRODUCT_GROUPS",
        "number_of_periods_purchased": "NUM_PERIODS",
        "pct_transactions_on_markdowns_discounts": "PCT_TXNS_ON_MKD_DISC",
    },
    "address_demographics": {
        "presence_of_child_y": "_child_y",
        "presence_of_child_n": "_child_n",
        "marital_stat_m": "_married",
        "marital_stat_s": "_single",
        "edu_1st_1": "_edu_1",
        "edu_1st_2": "_edu_2",
        "edu_1st_3": "_edu_3",
        "edu_1st_4": "_edu_4",
    },
}

SNAPSHOT_TABLES: tuple[str, ...] = tuple(SNAPSHOT_MEASURES)

# Columns of the feature table, in order.
FEATURE_COLUMNS: tuple[str, ...] = (
    "CUSTOMER_ID",
    "ADDRESS_ID",
    "PREVIOUS_PURCHASE",
    "SALES_6M",
    "FP",
    "COUPON_EXPENSE_6M",
    "FREQUENCY_6M",
    "PCT_TXNS_ON_MKD_DISC",
    "BUYS_Q_03",
    "COUPON_Q_03",
    "PH_PFREQ90D",
    "PH_CFREQ90D",
    "PH_MREDEEM90D",
    "INSTORE_RFM_DECILE",
    "ECOM_R_DECILE",
    "OFFCOUPON_RFM_DECILE",
    "NUM_PERIODS",
    "NUM_PRODUCT_GROUPS",
    "PRESENCE_OF_CHILD",
    "EDU_1ST",
    "MARITAL_STAT",
)

_SUM_TYPE = "decimal(28,2)"
# Number of distinct negative keys spread over rows that have no address.
_NULL_KEY_SPREAD = 4096


def _date(value: dt.date | str | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def qualifies(format_id: int = 1, types: Sequence[str] = ("S", "M")) -> Column:
    """Whether the model counts a sales row: format ``format_id``, gross sales present, type code exactly in ``types``."""
    return (
        (F.col("concept_format_id") == format_id)
        & F.col("gross_sales").isNotNull()
        & F.col("sales_transaction_type_code").isin(*types)
    )


def qualifying_transactions(txns: DataFrame, format_id: int = 1, types: Sequence[str] = ("S", "M")) -> DataFrame:
    """Sales rows the model counts."""
    return txns.filter(qualifies(format_id, types))


def attach_customer(txns: DataFrame, links: DataFrame) -> DataFrame:
    """Inner join of sales to every link row of the same id with ``customer_id > 0``.

    Repeated sales rows and repeated or second links each count, as delivered.
    """
    known = links.filter(F.col("customer_id") > 0).select("trans_id", "customer_id")
    return txns.join(known, txns["transaction_guid"] == known["trans_id"], "inner")


def customer_sales(
    txns: DataFrame,
    links: DataFrame,
    day_from: dt.date | str | None = None,
    day_to: dt.date | str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Qualifying sales paired with customers: ``CUSTOMER_ID, DAY, sales, coupon_expense``, then the columns to ``keep``.

    Optional day bounds are applied to the booking date before the join, so
    they are pushed into the scan.
    """
    q = qualifying_transactions(txns)
    if day_from is not None:
        q = q.filter(F.col("transaction_booked_date") >= _date(day_from))
    if day_to is not None:
        q = q.filter(F.col("transaction_booked_date") <= _date(day_to))
    q = q.select("transaction_guid", "transaction_booked_date", "sales", "coupon_expense", *keep)
    return attach_customer(q, links).select(
        F.col("customer_id").alias("CUSTOMER_ID"),
        F.col("transaction_booked_date").alias("DAY"),
        "sales",
        "coupon_expense",
        *keep,
    )


def daily_rollup(paired: DataFrame, flag: str | None = None) -> DataFrame:
    """One row per (customer, day): summed sales and coupon expense, and paired row count.

    A sum over only NULLs stays NULL. The aggregate is partial before the
    shuffle, so a hot customer costs one row per day and partition.
    With ``flag``, a boolean column, the same three follow for the flagged rows alone (``FLAGGED_SALES`` and so on).
    """
    totals = [
        F.sum("sales").cast(_SUM_TYPE).alias("SALES"),
        F.sum("coupon_expense").cast(_SUM_TYPE).alias("COUPON_EXPENSE"),
        F.count(F.lit(1)).alias("TXN_ROWS"),
    ]
    if flag:
        totals += [
            F.sum(F.when(F.col(flag), F.col("sales"))).cast(_SUM_TYPE).alias("FLAGGED_SALES"),
            F.sum(F.when(F.col(flag), F.col("coupon_expense"))).cast(_SUM_TYPE).alias("FLAGGED_COUPON_EXPENSE"),
            F.count_if(F.col(flag)).alias("FLAGGED_TXN_ROWS"),
        ]
    return paired.groupBy("CUSTOMER_ID", "DAY").agg(*totals)


def stack_flagged(daily: DataFrame, flag: str) -> DataFrame:
    """The daily rows of all sales (``flag`` false) and those of flagged sales alone (true), one below the other.

    Rows are shuffled by customer first, so each crosses the network once for both.
    """
    both = daily.repartition("CUSTOMER_ID").withColumn(flag, F.explode(F.array(F.lit(False), F.lit(True))))
    bought = ~F.col(flag) | (F.col("FLAGGED_TXN_ROWS") > 0)
    totals = [F.when(F.col(flag), F.col(f"FLAGGED_{c}")).otherwise(F.col(c)).alias(c) for c in ("SALES", "COUPON_EXPENSE", "TXN_ROWS")]
    return both.filter(bought).select("CUSTOMER_ID", "DAY", flag, *totals)


def active_window(df: DataFrame, as_of: dt.date | str, months: int = 12, col: str = "DAY") -> DataFrame:
    """Rows dated in ``[as_of - months, as_of]``, both ends included."""
    end = _date(as_of)
    return df.filter(F.col(col).between(F.add_months(end, -months), end))


def latest_purchase(daily: DataFrame, as_of: dt.date | str, months: int = 12) -> DataFrame:
    """Each active customer's anchor: latest qualifying day in the active year, and its period key."""
    return (
        active_window(daily, as_of, months)
        .groupBy("CUSTOMER_ID")
        .agg(F.max("DAY").alias("PREVIOUS_PURCHASE"))
        .withColumn("FP", period_key("PREVIOUS_PURCHASE"))
    )


def purchase_days(daily: DataFrame, as_of: dt.date | str, months: int = 12) -> DataFrame:
    """Distinct purchase days per active customer, and the one-and-done flag."""
    return (
        active_window(daily, as_of, months)
        .groupBy("CUSTOMER_ID")
        .agg(F.count(F.lit(1)).alias("PURCHASE_DAYS"))
        .withColumn("OAD", (F.col("PURCHASE_DAYS") == 1).cast("int"))
    )


def trailing_features(
    daily: DataFrame,
    as_of: dt.date | str | list[dt.date],
    active_months: int = 12,
    lookback_months: int = 6,
    cap: int = FREQUENCY_CAP,
    by: Sequence[str] = ("CUSTOMER_ID",),
) -> DataFrame:
    """Anchor per active customer (or per group of columns ``by``) with six-month sums and capped purchase-day count.

    Sums run over daily rows in ``[anchor - lookback_months, anchor]`` (month
    arithmetic clamps to month ends); an all-NULL sum stays NULL. The anchor
    comes from a window over the customer's daily rows, so there is no
    self-join, and the aggregate reuses the window's partitioning.

    ``as_of`` may be a list of days. An anchor has the same sums on every day that
    it is the latest purchase of, so it then comes once, with those days in ``AS_OF``.
    """
    if isinstance(as_of, list):
        return _anchors_of_days(daily, as_of, active_months, lookback_months, cap, by)
    end = _date(as_of)
    start = F.add_months(end, -active_months)
    earliest = F.add_months(start, -lookback_months)
    by_customer = Window.partitionBy(*by)
    anchored = (
        daily.filter(F.col("DAY").between(earliest, end))
        .withColumn("PREVIOUS_PURCHASE", F.max(F.when(F.col("DAY") >= start, F.col("DAY"))).over(by_customer))
        .filter(
            F.col("PREVIOUS_PURCHASE").isNotNull()
            & (F.col("DAY") >= F.add_months(F.col("PREVIOUS_PURCHASE"), -lookback_months))
        )
    )
    return anchored.groupBy(*by, "PREVIOUS_PURCHASE").agg(
        F.sum("SALES").cast(_SUM_TYPE).alias("SALES_6M"),
        F.sum("COUPON_EXPENSE").cast(_SUM_TYPE).alias("COUPON_EXPENSE_6M"),
        F.least(F.count(F.lit(1)), F.lit(cap)).cast("long").alias("FREQUENCY_6M"),
    ).withColumn("FP", period_key("PREVIOUS_PURCHASE"))


def _anchors_of_days(
    daily: DataFrame, days: list[dt.date], active_months: int, lookback_months: int, cap: int, by: Sequence[str]
) -> DataFrame:
    """``trailing_features`` of all ``days`` from one pass over the purchase days of each customer or group."""
    lookback = f"PARTITION BY {', '.join(by)} ORDER BY DAY RANGE BETWEEN INTERVAL {int(lookback_months)} MONTHS PRECEDING AND CURRENT ROW"
    purchases = daily.select(
        *by,
        F.col("DAY").alias("PREVIOUS_PURCHASE"),
        F.expr(f"sum(SALES) OVER ({lookback})").cast(_SUM_TYPE).alias("SALES_6M"),
        F.expr(f"sum(COUPON_EXPENSE) OVER ({lookback})").cast(_SUM_TYPE).alias("COUPON_EXPENSE_6M"),
        F.least(F.expr(f"count(1) OVER ({lookback})"), F.lit(cap)).cast("long").alias("FREQUENCY_6M"),
        F.lead("DAY").over(Window.partitionBy(*by).orderBy("DAY")).alias("_next"),
    )
    served = [
        F.when(
            F.col("PREVIOUS_PURCHASE").between(F.add_months(_date(day), -active_months), _date(day))
            & (F.col("_next").isNull() | (F.col("_next") > _date(day))),
            _date(day),
        )
        for day in days
    ]
    anchors = purchases.filter(F.coalesce(*served).isNotNull()).withColumn("AS_OF", F.array_compact(F.array(*served)))
    return anchors.withColumn("FP", period_key("PREVIOUS_PURCHASE")).drop("_next")


def rolling_features(
    daily: DataFrame,
    as_of: dt.date | str,
    horizon_days: int = HORIZON_DAYS,
    lookback_months: int = 6,
    cap: int = FREQUENCY_CAP,
) -> DataFrame:
    """Every purchase day with full follow-up as an anchor, with trailing sums and label.

    Anchors are the customer's qualifying days ``d <= as_of - horizon_days``.
    Sums run over ``[d - lookback_months, d]`` as a RANGE window (same bounds
    as ``add_months``); ``TARGET`` is 1 when the next qualifying day falls in
    ``(d, d + horizon_days]``.
    """
    end = _date(as_of)
    spec = (
        f"(PARTITION BY CUSTOMER_ID ORDER BY DAY "
        f"RANGE BETWEEN INTERVAL {int(lookback_months)} MONTHS PRECEDING AND CURRENT ROW)"
    )
    next_day = F.lead("DAY").over(Window.partitionBy("CUSTOMER_ID").orderBy("DAY"))
    return (
        daily.filter(F.col("DAY") <= end)
        .select(
            "CUSTOMER_ID",
            F.col("DAY").alias("PREVIOUS_PURCHASE"),
            F.expr(f"sum(SALES) OVER {spec}").cast(_SUM_TYPE).alias("SALES_6M"),
            F.expr(f"sum(COUPON_EXPENSE) OVER {spec}").cast(_SUM_TYPE).alias("COUPON_EXPENSE_6M"),
            F.least(F.expr(f"count(1) OVER {spec}"), F.lit(cap)).cast("long").alias("FREQUENCY_6M"),
            F.datediff(next_day, F.col("DAY")).alias("_gap"),
        )
        .filter(F.col("PREVIOUS_PURCHASE") <= F.date_sub(end, horizon_days))
        .withColumn("FP", period_key("PREVIOUS_PURCHASE"))
        .withColumn("TARGET", F.coalesce((F.col("_gap").between(1, horizon_days)).cast("int"), F.lit(0)))
        .drop("_gap")
    )


def repurchase_label(daily: DataFrame, as_of: dt.date | str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Every qualifying day with full follow-up, its next purchase day and the 90-day label."""
    end = _date(as_of)
    w = Window.partitionBy("CUSTOMER_ID").orderBy("DAY")
    return (
        daily.filter(F.col("DAY") <= end)
        .select(
            "CUSTOMER_ID",
            F.col("DAY").alias("PURCHASE_DAY"),
            F.lead("DAY").over(w).alias("NEXT_PURCHASE"),
        )
        .filter(F.col("PURCHASE_DAY") <= F.date_sub(end, horizon_days))
        .withColumn("DAYS_TO_NEXT", F.datediff("NEXT_PURCHASE", "PURCHASE_DAY"))
        .withColumn(
            "TARGET",
            F.coalesce(F.col("DAYS_TO_NEXT").between(1, horizon_days).cast("int"), F.lit(0)),
        )
    )


def valid_addresses(addresses: DataFrame) -> DataFrame:
    """Current addresses with purge flag exactly ``N`` and both ids positive.

    Identical rows are merged with their count in ``ADDRESS_ROWS``, which
    keeps one output row per distinct address while preserving the weight a
    repeated address row gives to the sums.
    """
    return (
        addresses.filter(
            (F.col("customer_purge_ind") == "N") & (F.col("customer_id") > 0) & (F.col("address_id") > 0)
        )
        .groupBy("customer_id", "address_id")
        .agg(F.count(F.lit(1)).alias("ADDRESS_ROWS"))
    )


def attach_address(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left join to the valid addresses: one row per distinct address, else one with NULL.

    Sums are multiplied by the number of identical address rows; frequency is not.
    """
    valid = valid_addresses(addresses).select(
        F.col("customer_id").alias("CUSTOMER_ID"),
        F.col("address_id").alias("_valid_address"),
        F.col("ADDRESS_ROWS").alias("_address_rows"),
    )
    joined = df.join(valid, "CUSTOMER_ID", "left")
    weight = F.coalesce(F.col("_address_rows"), F.lit(1))
    return (
        joined.withColumn("ADDRESS_ID", F.col("_valid_address"))
        .withColumn("SALES_6M", (F.col("SALES_6M") * weight).cast(_SUM_TYPE))
        .withColumn("COUPON_EXPENSE_6M", (F.col("COUPON_EXPENSE_6M") * weight).cast(_SUM_TYPE))
        .drop("_valid_address", "_address_rows")
    )


def _snapshot_side(snapshot: DataFrame, measures: Mapping[str, str], periods: tuple[str | None, str | None]) -> DataFrame:
    side = snapshot.filter(F.col("address_guid") > 0)
    low, high = periods
    if low is not None:
        side = side.filter(F.col("fiscal_period_name") >= low)
    if high is not None:
        side = side.filter(F.col("fiscal_period_name") <= high)
    return side.select(
        F.col("address_guid").alias("_snap_address"),
        F.col("fiscal_period_name").alias("_snap_period"),
        *[F.col(src).alias(dst) for src, dst in measures.items()],
    )


def attach_snapshots(
    df: DataFrame,
    snapshots: Mapping[str, DataFrame],
    periods: tuple[str | None, str | None] = (None, None),
) -> DataFrame:
    """Left joins to each snapshot on the exact (ADDRESS_ID, FP) key; fan-out kept.

    A missing month gives NULL measures (this is not an as-of join). Snapshot
    scans are limited to positive addresses and, when given, the period range
    the anchors can reach, which prunes period-partitioned snapshots.
    """
    key = F.coalesce(
        F.col("ADDRESS_ID"),
        F.lit(-1) - F.pmod(F.xxhash64("CUSTOMER_ID", "PREVIOUS_PURCHASE"), F.lit(_NULL_KEY_SPREAD)),
    )
    out = df.withColumn("_addr_key", key)
    for name, measures in SNAPSHOT_MEASURES.items():
        if name not in snapshots:
            # An absent snapshot behaves like one with no matching month.
            for dst in measures.values():
                kind = "double" if dst == "PCT_TXNS_ON_MKD_DISC" else "long"
                out = out.withColumn(dst, F.lit(None).cast(kind))
            continue
        side = _snapshot_side(snapshots[name], measures, periods)
        out = out.join(
            side,
            (out["_addr_key"] == side["_snap_address"]) & (out["FP"] == side["_snap_period"]),
            "left",
        ).drop("_snap_address", "_snap_period")
    return out.drop("_addr_key")


def decode_demographics(df: DataFrame, unknown: int = UNKNOWN_CODE) -> DataFrame:
    """Turn the demographic flags into codes: child (y, n), education (1-4), marital status (m, s)."""
    return (
        df.withColumn("PRESENCE_OF_CHILD", decode_flags(["_child_y", "_child_n"], unknown))
        .withColumn("EDU_1ST", decode_flags(["_edu_1", "_edu_2", "_edu_3", "_edu_4"], unknown))
        .withColumn("MARITAL_STAT", decode_flags(["_married", "_single"], unknown))
    )


def feature_rows(
    anchors: DataFrame,
    addresses: DataFrame,
    snapshots: Mapping[str, DataFrame],
    periods: tuple[str | None, str | None] = (None, None),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Anchors with trailing sums -> address -> snapshots -> decoded codes, in feature-table order."""
    wide = decode_demographics(attach_snapshots(attach_address(anchors, addresses), snapshots, periods))
    return wide.select(*FEATURE_COLUMNS, *extra)


def period_bounds(as_of: dt.date, active_months: int = 12, lag_months: int = 4) -> tuple[str, str]:
    """Lowest and highest period key an anchor in the active year can have."""

    def shift(day: dt.date, months: int) -> dt.date:
        y, m = divmod(day.year * 12 + day.month - 1 + months, 12)
        return dt.date(y, m + 1, 1)

    low = shift(as_of, -active_months - lag_months)
    high = shift(as_of, -lag_months)
    return f"{low.year:04d}P{low.month:02d}", f"{high.year:04d}P{high.month:02d}"
