"""Values that define the production model and its outputs."""

from __future__ import annotations

import datetime as _dt

# The 14 model features, in the order the scoring model expects them.
MODEL_FEATURES: tuple[str, ...] = (
    "SALES_6M",
    "FREQUENCY_6M",
    "BUYS_Q_03",
    "COUPON_Q_03",
    "PH_MREDEEM90D",
    "PH_PFREQ90D",
    "PH_CFREQ90D",
    "INSTORE_RFM_DECILE",
    "ECOM_R_DECILE",
    "OFFCOUPON_RFM_DECILE",
    "NUM_PERIODS",
    "NUM_PRODUCT_GROUPS",
    "PRESENCE_OF_CHILD",
    "MARITAL_STAT",
)

# Frozen decile edges of the production model, ascending from 0 to 1.
# A probability in (edge[i-1], edge[i]] gets decile 11 - i, so the highest
# probabilities land in decile 1.
DECILE_EDGES: tuple[float, ...] = (
    0.0,
    0.19662877,
    0.21054794,
    0.25123934,
    0.26712146,
    0.42682036,
    0.493293,
    0.59348687,
    0.67486295,
    0.77079006,
    1.0,
)

# Missing-value fills chosen by column name: the first rule whose text occurs
# in the name (case-sensitive) wins; otherwise DEFAULT_FILL.
FILL_RULES: tuple[tuple[str, int], ...] = (("DECILE", 11), ("_R", 366))
DEFAULT_FILL = 0

# Columns that are never filled: identifiers and labels.
NO_FILL_COLUMNS: tuple[str, ...] = ("CUSTOMER_ID", "TARGET", "OAD")

# Money columns whose negative values are clamped to zero.
CLAMP_COLUMNS: tuple[str, ...] = ("SALES_6M", "COUPON_EXPENSE_6M")

# Measures truncated toward zero to whole numbers before modelling.
TRUNCATE_COLUMNS: tuple[str, ...] = (
    "SALES_6M",
    "COUPON_EXPENSE_6M",
    "PCT_TXNS_ON_MKD_DISC",
    "BUYS_Q_03",
    "COUPON_Q_03",
    "PH_MREDEEM90D",
    "PH_PFREQ90D",
    "PH_CFREQ90D",
    "INSTORE_RFM_DECILE",
    "ECOM_R_DECILE",
    "OFFCOUPON_RFM_DECILE",
)

# Default point in time of the nightly job on the shipped tables.
DEFAULT_AS_OF = _dt.date(2021, 9, 30)

# Repurchase horizon in days.
HORIZON_DAYS = 90

# Upper bound on the 6-month purchase-day frequency.
FREQUENCY_CAP = 20

# Unknown code of decoded demographic flags.
UNKNOWN_CODE = 99

# Predicted class threshold: class 1 only when P is strictly above it.
CLASS_THRESHOLD = 0.5

# Columns of the scores table, in order.
SCORE_COLUMNS: tuple[str, ...] = ("CUSTOMER_ID", "PREVIOUS_PURCHASE", "DECILE", "P")
