"""Independent statements, in DuckDB SQL, of what the jobs return.

Each query reads the source tables registered as views under their own names
and computes a job's result by a different route than the Spark code (for
example, the forest is walked with a recursive CTE over ``forest_nodes``).
Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

from rebuy.constants import DECILE_EDGES, MODEL_FEATURES

_SQL_DIR = Path(__file__).with_name("sql")


def _money(c: str) -> str:
    return f"CAST(trunc(CASE WHEN coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0) < 0 THEN 0 ELSE coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0) END) AS BIGINT)"


def _fill(c: str, v: int, double: bool = False, trunc: bool = False) -> str:
    inner = f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, {v})" if double else f"coalesce({c}, {v})"
    if trunc:
        inner = f"CAST(trunc({inner}) AS BIGINT)"
    return f"{inner} AS {c}"


# The extract cleaned for modelling: name-rule fills, clamped money, truncated measures.
CLEAN_EXTRACT_CTE = f"""clean AS (
    SELECT CUSTOMER_ID, COHORT, coalesce(ADDRESS_ID, 0) AS ADDRESS_ID, PREVIOUS_PURCHASE, FP,
           {_money('SALES_6M')} AS SALES_6M,
           {_money('COUPON_EXPENSE_6M')} AS COUPON_EXPENSE_6M,
           {_fill('FREQUENCY_6M', 0)},
           {_fill('PCT_TXNS_ON_MKD_DISC', 0, double=True, trunc=True)},
           {_fill('BUYS_Q_03', 0)}, {_fill('COUPON_Q_03', 0)},
           {_fill('PH_PFREQ90D', 0)}, {_fill('PH_CFREQ90D', 0)},
           {_fill('PH_REDEEM90D', 366)}, {_fill('PH_MREDEEM90D', 0)},
           {_fill('PH_MCPSALE90D', 0, double=True)},
           {_fill('INSTORE_RFM_DECILE', 11)}, {_fill('ECOM_R_DECILE', 11)},
           {_fill('ECOM_M_DECILE', 11)}, {_fill('OFFCOUPON_RFM_DECILE', 11)},
           {_fill('NUM_PERIODS', 0)}, {_fill('NUM_PRODUCT_GROUPS', 0)},
           {_fill('PRESENCE_OF_CHILD', 0)}, {_fill('EDU_1ST', 0)}, {_fill('MARITAL_STAT', 0)},
           {_fill('RECENCY_6M', 0)},
           {_fill('HOME_STORE_DISTANCE_NBR', 0, double=True)},
           TARGET, OAD
    FROM cohort_extract
)"""

_FEATURE_CASE = "CASE upper(n.feature) " + " ".join(f"WHEN '{f}' THEN CAST(r.{f} AS DOUBLE)" for f in MODEL_FEATURES) + " END"

_DECILE_CASE = (
    "CASE WHEN P IS NULL OR isnan(P) THEN NULL "
    f"WHEN P = {DECILE_EDGES[0]!r} THEN 10 "
    + " ".join(
        f"WHEN P > {DECILE_EDGES[i - 1]!r} AND P <= {DECILE_EDGES[i]!r} THEN {11 - i}" for i in range(1, 11)
    )
    + " END"
)

# Every cleaned row walked through every tree of forest_nodes; P is the mean leaf share.
SCORED_EXTRACT_CTE = (
    CLEAN_EXTRACT_CTE
    + f""",
numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM clean),
walk AS (
    SELECT r.rid, t.tree, 0 AS node
    FROM numbered r CROSS JOIN (SELECT DISTINCT tree FROM forest_nodes) t
    UNION ALL
    SELECT w.rid, w.tree,
           CASE WHEN {_FEATURE_CASE} <= n.threshold THEN n.left_child ELSE n.right_child END AS node
    FROM walk w
    JOIN forest_nodes n ON n.tree = w.tree AND n.node = w.node
    JOIN numbered r ON r.rid = w.rid
    WHERE n.left_child <> -1
),
probs AS (
    SELECT w.rid, avg(n.weight1 / (n.weight0 + n.weight1)) AS P
    FROM walk w JOIN forest_nodes n ON n.tree = w.tree AND n.node = w.node
    WHERE n.left_child = -1
    GROUP BY w.rid
),
scored AS (
    SELECT r.*, p.P, 1 - p.P AS P0, CASE WHEN p.P > 0.5 THEN 1 ELSE 0 END AS PREDICTED,
           {_DECILE_CASE.replace('P ', 'p.P ').replace('(P)', '(p.P)')} AS DECILE
    FROM numbered r JOIN probs p ON p.rid = r.rid
),
labelled AS (SELECT * FROM scored WHERE TARGET IS NOT NULL)"""
)


def _with(body: str, ctes: str = SCORED_EXTRACT_CTE) -> str:
    """``WITH ctes`` then ``body``; a body starting with a comma adds CTEs of its own."""
    return f"WITH RECURSIVE {ctes}{body}" if body.startswith(",") else f"WITH RECURSIVE {ctes}\n{body}"


def _report(group: str = "") -> str:
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    return f"""counts AS (
    SELECT {g}
           count(*) FILTER (WHERE TARGET = 1 AND PREDICTED = 1) AS tp,
           count(*) FILTER (WHERE TARGET = 0 AND PREDICTED = 1) AS fp,
           count(*) FILTER (WHERE TARGET = 1 AND PREDICTED = 0) AS fn,
           count(*) FILTER (WHERE TARGET = 0 AND PREDICTED = 0) AS tn
    FROM labelled {by}
),
rates AS (
    SELECT {g} tp + fp + fn + tn AS n,
           CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
           CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
           tp + fn AS s1, tn + fp AS s0,
           (tp + tn) / (tp + fp + fn + tn) AS acc
    FROM counts
),
f AS (
    SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
              CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
    FROM rates
)
SELECT {g}'0' AS LABEL, p0 AS PRECISION, r0 AS RECALL, f0 AS F1, s0 AS SUPPORT, acc AS ACCURACY FROM f
UNION ALL SELECT {g}'1', p1, r1, f1, s1, acc FROM f
UNION ALL SELECT {g}'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, acc FROM f
UNION ALL SELECT {g}'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n, acc FROM f"""


_SALES_PAIRED = """paired AS (
    SELECT l.customer_id, t.transaction_booked_date AS day, t.sales, t.coupon_expense
    FROM transactions t JOIN txn_customer l ON t.transaction_guid = l.trans_id
    WHERE t.concept_format_id = 1 AND t.gross_sales IS NOT NULL
      AND t.sales_transaction_type_code IN ('S', 'M') AND l.customer_id > 0
)"""

_ACTIVE = "day BETWEEN CAST(DATE '2021-09-30' - INTERVAL 12 MONTH AS DATE) AND DATE '2021-09-30'"


def _auc_sql(group: str) -> str:
    return f"""counts AS (
    SELECT {group} AS g, P, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET = 0) AS neg
    FROM labelled GROUP BY ALL
),
cum AS (
    SELECT *, sum(pos) OVER (PARTITION BY g ORDER BY P DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above
    FROM counts
)
SELECT g AS COHORT, CAST(sum(pos) AS BIGINT) AS POSITIVES, CAST(sum(neg) AS BIGINT) AS NEGATIVES,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(neg * (coalesce(above, 0) + pos / 2.0)) / (sum(pos) * sum(neg)) END AS AUC
FROM cum GROUP BY g"""


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result."""
    feature_table = (_SQL_DIR / "feature_table.sql").read_text()
    q: dict[str, str] = {
        "build_features": feature_table,
        "daily_rollup": f"""WITH {_SALES_PAIRED}
SELECT customer_id AS CUSTOMER_ID, day AS DAY, sum(sales) AS SALES, sum(coupon_expense) AS COUPON_EXPENSE,
       count(*) AS TXN_ROWS
FROM paired GROUP BY customer_id, day""",
        "latest_purchase": f"""WITH {_SALES_PAIRED}
SELECT customer_id AS CUSTOMER_ID, max(day) AS PREVIOUS_PURCHASE,
       strftime(max(day) - INTERVAL 4 MONTH, '%Y') || 'P' || strftime(max(day) - INTERVAL 4 MONTH, '%m') AS FP
FROM paired WHERE {_ACTIVE} GROUP BY customer_id""",
        "one_and_done_customers": f"""WITH {_SALES_PAIRED}
SELECT customer_id AS CUSTOMER_ID, count(DISTINCT day) AS PURCHASE_DAYS,
       CAST(count(DISTINCT day) = 1 AS INTEGER) AS OAD
FROM paired WHERE {_ACTIVE} GROUP BY customer_id""",
        "repurchase_label": f"""WITH {_SALES_PAIRED},
days AS (SELECT DISTINCT customer_id, day FROM paired WHERE day <= DATE '2021-09-30'),
nxt AS (SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS nd FROM days)
SELECT customer_id AS CUSTOMER_ID, day AS PURCHASE_DAY, nd AS NEXT_PURCHASE,
       CAST(nd - day AS INTEGER) AS DAYS_TO_NEXT,
       CAST(coalesce(nd - day BETWEEN 1 AND 90, false) AS INTEGER) AS TARGET
FROM nxt WHERE day <= DATE '2021-09-30' - 90""",
        "validate_transactions": """WITH linked AS (SELECT DISTINCT trans_id FROM txn_customer WHERE customer_id > 0),
r AS (
    SELECT CASE WHEN t.transaction_booked_date > DATE '2021-09-30' THEN 'future'
                WHEN t.concept_format_id IS NULL OR t.concept_format_id <> 1 THEN 'format'
                WHEN t.gross_sales IS NULL THEN 'gross'
                WHEN t.sales_transaction_type_code IS NULL OR t.sales_transaction_type_code NOT IN ('S', 'M') THEN 'type'
                WHEN l.trans_id IS NULL THEN 'unlinked'
                ELSE 'ok' END AS REASON
    FROM transactions t LEFT JOIN linked l ON l.trans_id = t.transaction_guid
)
SELECT REASON, count(*) AS ROWS FROM r GROUP BY REASON""",
        "replace_sentinel": """SELECT CUSTOMER_ID, COHORT, PREVIOUS_PURCHASE,
       CASE WHEN RECENCY_6M = 0 THEN 366 ELSE RECENCY_6M END AS RECENCY_6M
FROM cohort_extract""",
        "range_label": """SELECT CUSTOMER_ID, COHORT, PREVIOUS_PURCHASE, RECENCY_6M,
       CASE WHEN RECENCY_6M BETWEEN 30 AND 60 THEN 'Medium' WHEN RECENCY_6M BETWEEN 1 AND 29 THEN 'Easy' ELSE 'Unknown' END AS P_TYPE
FROM cohort_extract""",
        "select_model_features": "SELECT " + ", ".join(MODEL_FEATURES) + " FROM cohort_extract",
        "preprocess_features": _with("SELECT * FROM clean", CLEAN_EXTRACT_CTE),
        "class_weights": """WITH c AS (SELECT TARGET, count(*) AS ROWS FROM cohort_extract WHERE TARGET IS NOT NULL GROUP BY TARGET)
SELECT TARGET, ROWS, sum(ROWS) OVER () / (count(*) OVER () * ROWS) AS WEIGHT FROM c""",
        "score_cohort_extract": _with(
            "SELECT CUSTOMER_ID, CAST(PREVIOUS_PURCHASE AS TIMESTAMP) AS PREVIOUS_PURCHASE, CAST(DECILE AS BIGINT) AS DECILE, P FROM scored"
        ),
        "score_latest_cohort": _with(
            "SELECT CUSTOMER_ID, CAST(PREVIOUS_PURCHASE AS TIMESTAMP) AS PREVIOUS_PURCHASE, CAST(DECILE AS BIGINT) AS DECILE, P FROM scored WHERE COHORT = '2021-07'"
        ),
        "predict_class": _with("SELECT CUSTOMER_ID, COHORT, PREVIOUS_PURCHASE, TARGET, P, P0, PREDICTED FROM scored"),
        "confusion_matrix": _with(
            """, grid AS (SELECT a AS ACTUAL, p AS PREDICTED FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p)),
cells AS (
    SELECT g.ACTUAL, g.PREDICTED, count(l.rid) AS ROWS
    FROM grid g LEFT JOIN labelled l ON l.TARGET = g.ACTUAL AND l.PREDICTED = g.PREDICTED
    GROUP BY g.ACTUAL, g.PREDICTED
)
SELECT ACTUAL, PREDICTED, ROWS,
       coalesce(ROWS / nullif(sum(ROWS) OVER (PARTITION BY ACTUAL), 0), 0) AS ROW_SHARE,
       coalesce(ROWS / nullif(sum(ROWS) OVER (), 0), 0) AS TOTAL_SHARE
FROM cells"""
        ),
        "classification_report": _with("", SCORED_EXTRACT_CTE + ",\n" + _report()),
        "validate_out_of_time": _with("", SCORED_EXTRACT_CTE + ",\n" + _report("COHORT")),
        "score_metrics": _with(
            """SELECT count(*) AS ROWS,
       avg(CAST(PREDICTED = TARGET AS DOUBLE)) AS ACCURACY,
       avg(TARGET * ln(least(greatest(P, 1e-15), 1 - 1e-15)) + (1 - TARGET) * ln(1 - least(greatest(P, 1e-15), 1 - 1e-15))) AS NEG_LOG_LOSS,
       coalesce(count(*) FILTER (WHERE TARGET = 1 AND PREDICTED = 1) / nullif(count(*) FILTER (WHERE PREDICTED = 1), 0), 0) AS PRECISION,
       coalesce(count(*) FILTER (WHERE TARGET = 1 AND PREDICTED = 1) / nullif(count(*) FILTER (WHERE TARGET = 1), 0), 0) AS RECALL,
       coalesce(2.0 * count(*) FILTER (WHERE TARGET = 1 AND PREDICTED = 1)
                / nullif(count(*) FILTER (WHERE PREDICTED = 1) + count(*) FILTER (WHERE TARGET = 1), 0), 0) AS F1
FROM labelled"""
        ),
        "roc_curve": _with(
            """, d AS (SELECT P, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET = 0) AS neg FROM labelled GROUP BY P),
c AS (
    SELECT P, row_number() OVER (ORDER BY P DESC) AS POINT,
           sum(pos) OVER (ORDER BY P DESC) AS cp, sum(neg) OVER (ORDER BY P DESC) AS cn,
           sum(pos) OVER () AS tp, sum(neg) OVER () AS tn
    FROM d
)
SELECT 0 AS POINT, CAST('infinity' AS DOUBLE) AS THRESHOLD, 0.0 AS FPR, 0.0 AS TPR
UNION ALL SELECT POINT, P, cn / tn, cp / tp FROM c"""
        ),
        "roc_auc": _with(
            "",
            SCORED_EXTRACT_CTE
            + ",\n"
            + _auc_sql("COHORT").replace("FROM labelled GROUP BY ALL", "FROM (SELECT * FROM labelled UNION ALL SELECT * REPLACE ('ALL' AS COHORT) FROM labelled) GROUP BY ALL"),
        ),
        "class_mix": _with(
            """SELECT TARGET AS ACTUAL, PREDICTED, count(*) AS ROWS,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS PCT
FROM labelled GROUP BY TARGET, PREDICTED"""
        ),
        "probability_bands": _with(
            """, b AS (SELECT * FROM (VALUES ('low'), ('mid'), ('high')) v(BAND)),
s AS (SELECT CASE WHEN P <= 0.3 THEN 'low' WHEN P <= 0.5 THEN 'mid' ELSE 'high' END AS BAND FROM scored)
SELECT b.BAND, count(s.BAND) AS ROWS, round(100.0 * count(s.BAND) / (SELECT count(*) FROM scored), 2) AS PCT
FROM b LEFT JOIN s ON s.BAND = b.BAND GROUP BY b.BAND"""
        ),
        "threshold_audit": _with(
            """SELECT 'p_le_0.3' AS CONDITION, count(*) FILTER (WHERE P <= 0.3) AS ROWS, count(*) FILTER (WHERE P <= 0.3) / count(*) AS SHARE FROM labelled
UNION ALL SELECT 'p_lt_0.3', count(*) FILTER (WHERE P < 0.3), count(*) FILTER (WHERE P < 0.3) / count(*) FROM labelled
UNION ALL SELECT 'p_ge_0.65_actual_0', count(*) FILTER (WHERE P >= 0.65 AND TARGET = 0), count(*) FILTER (WHERE P >= 0.65 AND TARGET = 0) / count(*) FROM labelled
UNION ALL SELECT 'p_gt_0.65_actual_0', count(*) FILTER (WHERE P > 0.65 AND TARGET = 0), count(*) FILTER (WHERE P > 0.65 AND TARGET = 0) / count(*) FROM labelled
UNION ALL SELECT 'p_gt_0.5_actual_1', count(*) FILTER (WHERE P > 0.5 AND TARGET = 1), count(*) FILTER (WHERE P > 0.5 AND TARGET = 1) / count(*) FROM labelled"""
        ),
        "cohort_capture": _with(
            """SELECT COHORT, count(*) FILTER (WHERE OAD = 1) AS OAD_ROWS,
       100.0 * count(*) FILTER (WHERE OAD = 1 AND PREDICTED = 0) / nullif(count(*) FILTER (WHERE OAD = 1), 0) AS OAD_PREDICTED_0_PCT,
       count(*) FILTER (WHERE PREDICTED = 1) AS PREDICTED_1_ROWS
FROM scored GROUP BY COHORT"""
        ),
        "decile_lift": _with(
            """, c AS (SELECT COHORT, count(*) AS n, count(*) FILTER (WHERE TARGET = 1) AS pos FROM labelled GROUP BY COHORT),
d AS (SELECT COHORT, DECILE, count(*) AS ROWS, count(*) FILTER (WHERE TARGET = 1) AS POSITIVES FROM labelled WHERE DECILE IS NOT NULL GROUP BY COHORT, DECILE)
SELECT d.COHORT, CAST(d.DECILE AS BIGINT) AS DECILE, d.ROWS, d.POSITIVES, d.POSITIVES / d.ROWS AS RATE,
       CASE WHEN c.pos = 0 THEN NULL ELSE (d.POSITIVES / d.ROWS) / (c.pos / c.n) END AS LIFT
FROM d JOIN c ON c.COHORT = d.COHORT"""
        ),
        "decile_distribution": _with(
            """SELECT CAST(d AS BIGINT) AS DECILE, count(s.DECILE) AS ROWS
FROM range(1, 11) r(d) LEFT JOIN scored s ON s.DECILE = r.d GROUP BY d"""
        ),
        "score_summary": _with(
            """SELECT count(*) AS ROWS, avg(P) AS MEAN_P, count(*) FILTER (WHERE DECILE = 10) AS DECILE_10_ROWS,
       count(*) FILTER (WHERE DECILE = 1) AS DECILE_1_ROWS FROM scored"""
        ),
        "quantile_edges": _with(
            """SELECT CAST(unnest(range(0, 100, 10)) AS INTEGER) AS Q,
       unnest(quantile_cont(P, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS EDGE
FROM scored"""
        ),
        "top_customers_by_score": _with(
            """SELECT CAST(row_number() OVER (ORDER BY P DESC, CUSTOMER_ID, COHORT, PREVIOUS_PURCHASE) AS INTEGER) AS RANK,
       CUSTOMER_ID, COHORT, PREVIOUS_PURCHASE, P
FROM scored ORDER BY RANK LIMIT 100"""
        ),
        "null_profile": None,
        "score_customers": None,
    }
    q["dedupe_transactions"] = """SELECT transaction_guid, transaction_booked_date, sales, coupon_expense, gross_sales,
       concept_format_id, sales_transaction_type_code, load_ts
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_guid ORDER BY load_ts DESC) AS rn FROM transactions)
WHERE rn = 1"""
    q["stream_daily_rollup"] = q["daily_rollup"]
    q["stream_latest_purchase"] = q["latest_purchase"]
    q["stream_score_extract"] = q["score_cohort_extract"]
    q["refresh_features_incremental"] = feature_table
    q.update(more_reference_sql(feature_table))
    q["null_profile"] = _null_profile_sql()
    q["score_customers"] = f"{_scores_ctes(feature_table)}\nSELECT CUSTOMER_ID, PREVIOUS_PURCHASE, DECILE, P FROM scores"
    q.update(_campaign_sql(feature_table))
    return {k: v for k, v in q.items() if v}


_EXTRACT_COLUMNS = (
    ("CUSTOMER_ID", False), ("COHORT", False), ("ADDRESS_ID", False), ("PREVIOUS_PURCHASE", False), ("FP", False),
    ("SALES_6M", True), ("COUPON_EXPENSE_6M", True), ("FREQUENCY_6M", False), ("PCT_TXNS_ON_MKD_DISC", True),
    ("BUYS_Q_03", False), ("COUPON_Q_03", False), ("PH_PFREQ90D", False), ("PH_CFREQ90D", False),
    ("PH_REDEEM90D", False), ("PH_MREDEEM90D", False), ("PH_MCPSALE90D", True), ("INSTORE_RFM_DECILE", False),
    ("ECOM_R_DECILE", False), ("ECOM_M_DECILE", False), ("OFFCOUPON_RFM_DECILE", False), ("NUM_PERIODS", False),
    ("NUM_PRODUCT_GROUPS", False), ("PRESENCE_OF_CHILD", False), ("EDU_1ST", False), ("MARITAL_STAT", False),
    ("RECENCY_6M", False), ("HOME_STORE_DISTANCE_NBR", True), ("TARGET", False), ("OAD", False),
)


def _null_profile_sql() -> str:
    parts = []
    for c, dbl in _EXTRACT_COLUMNS:
        miss = f"({c} IS NULL OR isnan({c}))" if dbl else f"{c} IS NULL"
        parts.append(
            f"SELECT '{c}' AS COLUMN, count(*) FILTER (WHERE {miss}) AS MISSING, count(*) FILTER (WHERE NOT {miss}) AS PRESENT, "
            f"100.0 * count(*) FILTER (WHERE NOT {miss}) / count(*) AS COVERAGE_PCT, "
            f"100.0 * count(*) FILTER (WHERE NOT {miss}) / count(*) < 100 AS INCOMPLETE FROM cohort_extract"
        )
    return "\nUNION ALL ".join(parts)


def _scores_ctes(feature_table: str) -> str:
    """``scores``: the feature table, cleaned by name rules and scored by walking forest_nodes."""
    return f"""WITH RECURSIVE features AS ({feature_table}),
clean AS (
    SELECT CUSTOMER_ID, ADDRESS_ID, PREVIOUS_PURCHASE,
           CAST(trunc(greatest(coalesce(SALES_6M, 0), 0)) AS BIGINT) AS SALES_6M,
           coalesce(FREQUENCY_6M, 0) AS FREQUENCY_6M,
           coalesce(BUYS_Q_03, 0) AS BUYS_Q_03, coalesce(COUPON_Q_03, 0) AS COUPON_Q_03,
           coalesce(PH_MREDEEM90D, 0) AS PH_MREDEEM90D, coalesce(PH_PFREQ90D, 0) AS PH_PFREQ90D,
           coalesce(PH_CFREQ90D, 0) AS PH_CFREQ90D,
           coalesce(INSTORE_RFM_DECILE, 11) AS INSTORE_RFM_DECILE, coalesce(ECOM_R_DECILE, 11) AS ECOM_R_DECILE,
           coalesce(OFFCOUPON_RFM_DECILE, 11) AS OFFCOUPON_RFM_DECILE,
           coalesce(NUM_PERIODS, 0) AS NUM_PERIODS, coalesce(NUM_PRODUCT_GROUPS, 0) AS NUM_PRODUCT_GROUPS,
           PRESENCE_OF_CHILD, MARITAL_STAT
    FROM features
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM clean),
walk AS (
    SELECT r.rid, t.tree, 0 AS node
    FROM numbered r CROSS JOIN (SELECT DISTINCT tree FROM forest_nodes) t
    UNION ALL
    SELECT w.rid, w.tree,
           CASE WHEN {_FEATURE_CASE} <= n.threshold THEN n.left_child ELSE n.right_child END
    FROM walk w
    JOIN forest_nodes n ON n.tree = w.tree AND n.node = w.node
    JOIN numbered r ON r.rid = w.rid
    WHERE n.left_child <> -1
),
probs AS (
    SELECT w.rid, avg(n.weight1 / (n.weight0 + n.weight1)) AS P
    FROM walk w JOIN forest_nodes n ON n.tree = w.tree AND n.node = w.node
    WHERE n.left_child = -1 GROUP BY w.rid
),
scores AS (
    SELECT r.CUSTOMER_ID, r.ADDRESS_ID, CAST(r.PREVIOUS_PURCHASE AS TIMESTAMP) AS PREVIOUS_PURCHASE,
           CAST({_DECILE_CASE.replace('P ', 'p.P ').replace('(P)', '(p.P)')} AS BIGINT) AS DECILE, p.P
    FROM numbered r JOIN probs p ON p.rid = r.rid
)"""


def _campaign_sql(feature_table: str) -> dict[str, str]:
    """Statements for the campaign jobs, over the scored customers, the scored extract or the paired sales."""
    text = {f.stem: f.read_text() for f in _SQL_DIR.glob("*.sql")}
    past = _scores_ctes(feature_table.replace("2021-09-30", "2021-06-30"))
    paired = f"WITH paired AS ({text['paired_sales']})\n"
    return {
        "mailing_list": f"{_scores_ctes(feature_table)}\n{text['mailing_list']}",
        "campaign_backtest": f"{past}, sold AS ({text['paired_sales']})\n{text['campaign_backtest']}",
        "return_curve": paired + text["return_curve"],
        "rfm_snapshots": paired + text["rfm_snapshots"],
        "calibrate_scores": f"WITH RECURSIVE {SCORED_EXTRACT_CTE}\n{text['calibrate_scores']}",
    }


_NUMERIC_EXTRACT = [c for c, _ in _EXTRACT_COLUMNS if c not in ("CUSTOMER_ID", "COHORT", "ADDRESS_ID", "PREVIOUS_PURCHASE", "FP")]
_DOUBLE_EXTRACT = {c for c, dbl in _EXTRACT_COLUMNS if dbl}


def _present(c: str) -> str:
    """The column as DOUBLE with NaN as NULL."""
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _describe_sql() -> str:
    parts = [
        f"""SELECT '{c}' AS COLUMN, count(v) AS COUNT, avg(v) AS MEAN, stddev_samp(v) AS STD, min(v) AS MIN,
       quantile_cont(v, 0.25) AS Q25, quantile_cont(v, 0.5) AS Q50, quantile_cont(v, 0.75) AS Q75, max(v) AS MAX
FROM (SELECT {_present(c)} AS v FROM cohort_extract)"""
        for c in _NUMERIC_EXTRACT
    ]
    return "\nUNION ALL ".join(parts)


def _long_features(source: str, extra: str = "") -> str:
    """One row per (row, model feature): FEATURE, x (DOUBLE, NaN as NULL) and ``extra`` columns."""
    e = f", {extra}" if extra else ""
    return "\nUNION ALL ".join(f"SELECT '{f}' AS FEATURE, {_present(f)} AS x{e} FROM {source}" for f in MODEL_FEATURES)


def _histogram_sql() -> str:
    return f"""WITH long AS ({_long_features('cohort_extract')}),
vals AS (SELECT * FROM long WHERE x IS NOT NULL),
r AS (SELECT FEATURE, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w FROM vals GROUP BY FEATURE),
bins AS (SELECT r.*, b FROM r, range(1, 51) t(b))
SELECT bins.FEATURE, CAST(b AS INTEGER) AS BIN, lo + (b - 1) * w AS LOWER, lo + b * w AS UPPER,
       count(vals.x) AS COUNT
FROM bins LEFT JOIN vals ON vals.FEATURE = bins.FEATURE AND (
    (w = 0 AND b = 1)
    OR (w > 0 AND vals.x >= lo + (b - 1) * w AND (vals.x < lo + b * w OR b = 50))
)
GROUP BY bins.FEATURE, b, lo, w"""


def _pearson(y: str, x: str) -> str:
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


def _corr_sql() -> str:
    feats = list(MODEL_FEATURES)
    cols = ", ".join(f"{_present(f)} AS {f}" for f in feats)
    aggs = ", ".join(f"{_pearson(a, b)} AS r_{i}_{j}" for i, a in enumerate(feats) for j, b in enumerate(feats) if i <= j)
    rows = "\nUNION ALL ".join(
        f"SELECT '{a}' AS A, '{b}' AS B, r_{min(i, j)}_{max(i, j)} AS R FROM m"
        for i, a in enumerate(feats)
        for j, b in enumerate(feats)
    )
    return f"WITH v AS (SELECT {cols} FROM cohort_extract), m AS (SELECT {aggs} FROM v)\n{rows}"


def _target_corr_sql() -> str:
    parts = "\nUNION ALL ".join(
        f"SELECT '{f}' AS FEATURE, {_pearson('CAST(TARGET AS DOUBLE)', _present(f))} AS R FROM cohort_extract WHERE TARGET IS NOT NULL"
        for f in MODEL_FEATURES
    )
    return f"""WITH c AS ({parts})
SELECT FEATURE, R, abs(R) AS ABS_R,
       CAST(row_number() OVER (ORDER BY abs(R) DESC NULLS LAST, FEATURE) AS INTEGER) AS RANK
FROM c"""


def _drift_sql() -> str:
    return f"""WITH long AS ({_long_features('cohort_extract', 'COHORT, TARGET')}),
rates AS (SELECT COHORT, avg(CAST(TARGET AS DOUBLE)) AS POSITIVE_RATE FROM cohort_extract GROUP BY COHORT)
SELECT l.COHORT, l.FEATURE, count(*) AS ROWS, avg(CAST(x IS NULL AS DOUBLE)) AS MISSING_SHARE, avg(x) AS MEAN,
       any_value(r.POSITIVE_RATE) AS POSITIVE_RATE
FROM long l JOIN rates r ON r.COHORT = l.COHORT GROUP BY l.COHORT, l.FEATURE"""


def _column_kinds_sql() -> str:
    parts = []
    for c, dbl in _EXTRACT_COLUMNS:
        if dbl:
            distinct = (
                f"count(DISTINCT CASE WHEN isnan({c}) THEN NULL ELSE {c} END) + max(CASE WHEN isnan({c}) THEN 1 ELSE 0 END)"
                f" + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"
            )
        else:
            distinct = f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"
        numeric = c not in ("CUSTOMER_ID", "ADDRESS_ID", "COHORT", "PREVIOUS_PURCHASE", "FP")
        kind = (
            "'Other'"
            if not numeric
            else f"CASE WHEN d >= 12 THEN 'Continuous' WHEN {'1' if 'DECILE' not in c else '0'} = 1 THEN 'Categorical' ELSE 'Other' END"
        )
        parts.append(f"SELECT '{c}' AS COLUMN, CAST(d AS BIGINT) AS DISTINCT, {kind} AS KIND FROM (SELECT {distinct} AS d FROM cohort_extract)")
    return "\nUNION ALL ".join(parts)


def _selection_ctes() -> str:
    """Cleaned labelled rows in long form, with each feature's kind."""
    return (
        CLEAN_EXTRACT_CTE
        + f""",
lab AS (SELECT * FROM clean WHERE TARGET IS NOT NULL),
long AS ({_long_features('lab', 'TARGET')}),
kinds AS (
    SELECT FEATURE, CASE WHEN count(DISTINCT x) >= 12 THEN 'Continuous'
                         WHEN FEATURE NOT LIKE '%DECILE%' THEN 'Categorical' ELSE 'Other' END AS KIND
    FROM long GROUP BY FEATURE
),
cls AS (SELECT FEATURE, TARGET, count(*) AS n, sum(x) AS s, avg(x) AS m FROM long GROUP BY FEATURE, TARGET),
tot AS (SELECT FEATURE, sum(n) AS n, sum(s) AS s FROM cls GROUP BY FEATURE),
chi AS (
    SELECT c.FEATURE, CASE WHEN any_value(t.s) = 0 THEN NULL
           ELSE sum((c.s - c.n / t.n * t.s) * (c.s - c.n / t.n * t.s) / (c.n / t.n * t.s)) END AS CHI2
    FROM cls c JOIN tot t USING (FEATURE) GROUP BY c.FEATURE
),
ssw AS (SELECT l.FEATURE, sum((l.x - c.m) * (l.x - c.m)) AS ssw FROM long l JOIN cls c USING (FEATURE, TARGET) GROUP BY l.FEATURE),
ssb AS (SELECT c.FEATURE, sum(c.n * (c.m - t.s / t.n) * (c.m - t.s / t.n)) AS ssb, count(*) AS g, any_value(t.n) AS n
        FROM cls c JOIN tot t USING (FEATURE) GROUP BY c.FEATURE),
anova AS (SELECT b.FEATURE, CASE WHEN w.ssw > 0 THEN (b.ssb / (b.g - 1)) / (w.ssw / (b.n - b.g)) END AS F
          FROM ssb b JOIN ssw w USING (FEATURE))"""
    )


def _select_sql(score_cte: str, value: str, kind: str, k: int) -> str:
    return f"""WITH {_selection_ctes()}
SELECT s.FEATURE, s.{value},
       CAST(row_number() OVER (ORDER BY s.{value} DESC NULLS LAST, s.FEATURE) AS INTEGER) AS RANK,
       row_number() OVER (ORDER BY s.{value} DESC NULLS LAST, s.FEATURE) <= {k} AS SELECTED
FROM {score_cte} s JOIN kinds USING (FEATURE) WHERE kinds.KIND = '{kind}'"""


def _univariate_auc_sql() -> str:
    return f"""WITH {_selection_ctes()},
counts AS (SELECT FEATURE, x, count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET = 0) AS neg
           FROM long GROUP BY FEATURE, x),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY FEATURE ORDER BY x DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above
        FROM counts),
a AS (SELECT FEATURE, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                           ELSE sum(neg * (coalesce(above, 0) + pos / 2.0)) / (sum(pos) * sum(neg)) END AS A,
             sum(x * pos) / nullif(sum(pos), 0) AS m1, sum(x * neg) / nullif(sum(neg), 0) AS m0
      FROM cum GROUP BY FEATURE),
auc AS (SELECT FEATURE, CASE WHEN A IS NULL THEN NULL WHEN m1 > m0 THEN A WHEN m1 < m0 THEN 1 - A ELSE 0.5 END AS AUC FROM a)
SELECT FEATURE, AUC, CAST(row_number() OVER (ORDER BY AUC DESC NULLS LAST, FEATURE) AS INTEGER) AS RANK FROM auc"""


def _robust_scale_sql() -> str:
    stats = ", ".join(
        f"quantile_cont({f}, 0.5) AS m_{i}, quantile_cont({f}, 0.75) - quantile_cont({f}, 0.25) AS q_{i}"
        for i, f in enumerate(MODEL_FEATURES)
    )
    cols = ", ".join(
        f"CASE WHEN q_{i} = 0 THEN CAST({f} AS DOUBLE) - m_{i} ELSE (CAST({f} AS DOUBLE) - m_{i}) / q_{i} END AS {f}"
        for i, f in enumerate(MODEL_FEATURES)
    )
    return f"""WITH {CLEAN_EXTRACT_CTE},
s AS (SELECT {stats} FROM clean)
SELECT CUSTOMER_ID, COHORT, PREVIOUS_PURCHASE, {cols} FROM clean, s"""


def _quantile_decile_sql() -> str:
    e = "e"
    cases = " ".join(f"WHEN P > {e}[{i}] AND P <= {e}[{i + 1}] THEN {11 - i}" for i in range(1, 11))
    return _with(
        f""", edges AS (SELECT quantile_cont(P, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS e FROM scored)
SELECT CUSTOMER_ID, COHORT, PREVIOUS_PURCHASE, P,
       CAST(CASE WHEN P = e[1] THEN 10 {cases} END AS BIGINT) AS DECILE
FROM scored, edges"""
    )


def _snapshot_coverage_sql(feature_table: str) -> str:
    parts = "\nUNION ALL ".join(
        f"""SELECT '{t}' AS SNAPSHOT, a.FP, count(*) AS ANCHORS,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM {t} s WHERE s.address_guid = a.ADDRESS_ID AND s.fiscal_period_name = a.FP)) AS MATCHED
FROM anchors a GROUP BY a.FP"""
        for t in ("address_seasonality", "address_promo_history", "address_rfm", "address_shopping_metrics", "address_demographics")
    )
    return f"""WITH f AS ({feature_table}),
anchors AS (SELECT DISTINCT CUSTOMER_ID, ADDRESS_ID, FP FROM f WHERE ADDRESS_ID IS NOT NULL),
cov AS ({parts})
SELECT SNAPSHOT, FP, ANCHORS, MATCHED, MATCHED / ANCHORS AS MATCH_RATE FROM cov"""


def _validate_forest_sql() -> str:
    allowed = ", ".join(f"'{f.lower()}'" for f in MODEL_FEATURES)
    return f"""WITH RECURSIVE edges AS (
    SELECT tree, node AS parent, left_child AS child FROM forest_nodes WHERE left_child <> -1
    UNION ALL SELECT tree, node, right_child FROM forest_nodes WHERE left_child <> -1 AND right_child <> -1
),
walk AS (
    SELECT tree, node, 0 AS depth FROM forest_nodes WHERE node = 0
    UNION ALL
    SELECT e.tree, e.child, w.depth + 1 FROM walk w JOIN edges e ON e.tree = w.tree AND e.parent = w.node
    WHERE w.depth < 1000
),
per AS (
    SELECT tree, count(*) AS NODES, count(*) FILTER (WHERE left_child = -1) AS LEAVES,
           count(*) FILTER (WHERE node = 0) AS roots,
           count(*) FILTER (WHERE left_child <> -1 AND (feature IS NULL OR lower(feature) NOT IN ({allowed})
                                                        OR threshold IS NULL OR right_child = -1)) AS bad_splits,
           count(*) FILTER (WHERE left_child = -1 AND (weight0 IS NULL OR weight1 IS NULL OR weight0 < 0 OR weight1 < 0
                                                       OR NOT weight0 + weight1 > 0)) AS bad_leaves
    FROM forest_nodes GROUP BY tree
),
missing AS (
    SELECT e.tree, count(*) AS n FROM edges e
    WHERE NOT EXISTS (SELECT 1 FROM forest_nodes f WHERE f.tree = e.tree AND f.node = e.child) GROUP BY e.tree
),
parents AS (
    SELECT f.tree, count(*) FILTER (WHERE coalesce(p.n, 0) <> 1) AS bad
    FROM forest_nodes f LEFT JOIN (SELECT tree, child, count(*) AS n FROM edges GROUP BY tree, child) p
      ON p.tree = f.tree AND p.child = f.node
    WHERE f.node <> 0 GROUP BY f.tree
),
depths AS (SELECT tree, max(depth) AS d FROM walk GROUP BY tree)
SELECT p.tree AS TREE, p.NODES, p.LEAVES, CAST(coalesce(d.d, 0) AS INTEGER) AS DEPTH,
       p.roots >= 1 AND p.bad_splits = 0 AND p.bad_leaves = 0 AND coalesce(m.n, 0) = 0 AND coalesce(q.bad, 0) = 0 AS VALID
FROM per p LEFT JOIN missing m USING (tree) LEFT JOIN parents q USING (tree) LEFT JOIN depths d USING (tree)"""


def _tree_importance_sql() -> str:
    names = ", ".join(f"'{f}'" for f in MODEL_FEATURES)
    return f"""WITH RECURSIVE edges AS (
    SELECT tree, node AS parent, left_child AS child FROM forest_nodes WHERE left_child <> -1
    UNION ALL SELECT tree, node, right_child FROM forest_nodes WHERE left_child <> -1 AND right_child <> -1
),
up AS (
    SELECT tree, node AS anc, node AS leaf, 0 AS hops FROM forest_nodes WHERE left_child = -1
    UNION ALL
    SELECT u.tree, e.parent, u.leaf, u.hops + 1 FROM up u JOIN edges e ON e.tree = u.tree AND e.child = u.anc
    WHERE u.hops < 1000
),
w AS (
    SELECT u.tree, u.anc AS node, sum(coalesce(f.weight0, 0)) AS w0, sum(coalesce(f.weight1, 0)) AS w1
    FROM up u JOIN forest_nodes f ON f.tree = u.tree AND f.node = u.leaf GROUP BY u.tree, u.anc
),
h AS (
    SELECT tree, node, w0 + w1 AS w,
           CASE WHEN w0 + w1 > 0 THEN
               -(CASE WHEN w0 > 0 THEN w0 / (w0 + w1) * ln(w0 / (w0 + w1)) ELSE 0 END
                 + CASE WHEN w1 > 0 THEN w1 / (w0 + w1) * ln(w1 / (w0 + w1)) ELSE 0 END)
           ELSE 0 END AS e
    FROM w
),
dec AS (
    SELECT s.tree, upper(s.feature) AS FEATURE, sum(p.w * p.e - l.w * l.e - r.w * r.e) AS d
    FROM forest_nodes s
    JOIN h p ON p.tree = s.tree AND p.node = s.node
    JOIN h l ON l.tree = s.tree AND l.node = s.left_child
    JOIN h r ON r.tree = s.tree AND r.node = s.right_child
    WHERE s.left_child <> -1 GROUP BY s.tree, upper(s.feature)
),
tot AS (SELECT tree, sum(d) AS t FROM dec GROUP BY tree),
share AS (SELECT d.FEATURE, CASE WHEN t.t > 0 THEN d.d / t.t ELSE 0 END AS s FROM dec d JOIN tot t USING (tree)),
trees AS (SELECT count(DISTINCT tree) AS n FROM forest_nodes),
feats AS (SELECT unnest([{names}]) AS FEATURE),
imp AS (
    SELECT f.FEATURE, coalesce(sum(s.s), 0) / any_value(trees.n) AS IMPORTANCE
    FROM feats f LEFT JOIN share s USING (FEATURE), trees GROUP BY f.FEATURE
)
SELECT FEATURE, IMPORTANCE, CAST(row_number() OVER (ORDER BY IMPORTANCE DESC, FEATURE) AS INTEGER) AS RANK FROM imp"""


def more_reference_sql(feature_table: str) -> dict[str, str]:
    """Statements for profiling, selection, coverage and model-table jobs."""
    return {
        "describe_columns": _describe_sql(),
        "histogram": _histogram_sql(),
        "corr_matrix": _corr_sql(),
        "target_correlation": _target_corr_sql(),
        "feature_drift_by_cohort": _drift_sql(),
        "column_kinds": _column_kinds_sql(),
        "chi2_select": _select_sql("chi", "CHI2", "Categorical", 5),
        "anova_select": _select_sql("anova", "F", "Continuous", 6),
        "univariate_auc": _univariate_auc_sql(),
        "robust_scale": _robust_scale_sql(),
        "quantile_decile": _quantile_decile_sql(),
        "snapshot_coverage": _snapshot_coverage_sql(feature_table),
        "validate_forest_model": _validate_forest_sql(),
        "tree_importance": _tree_importance_sql(),
    }
