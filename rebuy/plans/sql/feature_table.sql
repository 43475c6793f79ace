-- Point-in-time customer feature table at as_of = 2021-09-30 (DuckDB dialect).
WITH paired AS (
    SELECT l.customer_id, t.transaction_booked_date AS day, t.sales, t.coupon_expense
    FROM transactions t
    JOIN txn_customer l ON t.transaction_guid = l.trans_id
    WHERE t.concept_format_id = 1
      AND t.gross_sales IS NOT NULL
      AND t.sales_transaction_type_code IN ('S', 'M')
      AND l.customer_id > 0
),
anchors AS (
    SELECT customer_id, max(day) AS anchor
    FROM paired
    WHERE day BETWEEN CAST(DATE '2021-09-30' - INTERVAL 12 MONTH AS DATE) AND DATE '2021-09-30'
    GROUP BY customer_id
),
lookback AS (
    SELECT a.customer_id, a.anchor,
           sum(p.sales) AS sales, sum(p.coupon_expense) AS coupon,
           least(count(DISTINCT p.day), 20) AS freq
    FROM anchors a
    JOIN paired p ON p.customer_id = a.customer_id
                 AND p.day BETWEEN CAST(a.anchor - INTERVAL 6 MONTH AS DATE) AND a.anchor
    GROUP BY a.customer_id, a.anchor
),
addresses AS (
    SELECT customer_id, address_id, count(*) AS n
    FROM customer_address
    WHERE customer_purge_ind = 'N' AND customer_id > 0 AND address_id > 0
    GROUP BY customer_id, address_id
),
base AS (
    SELECT t.customer_id AS CUSTOMER_ID,
           d.address_id AS ADDRESS_ID,
           t.anchor AS PREVIOUS_PURCHASE,
           CAST(t.sales * coalesce(d.n, 1) AS DECIMAL(28, 2)) AS SALES_6M,
           strftime(t.anchor - INTERVAL 4 MONTH, '%Y') || 'P' || strftime(t.anchor - INTERVAL 4 MONTH, '%m') AS FP,
           CAST(t.coupon * coalesce(d.n, 1) AS DECIMAL(28, 2)) AS COUPON_EXPENSE_6M,
           CAST(t.freq AS BIGINT) AS FREQUENCY_6M
    FROM lookback t
    LEFT JOIN addresses d ON d.customer_id = t.customer_id
)
SELECT b.CUSTOMER_ID, b.ADDRESS_ID, b.PREVIOUS_PURCHASE, b.SALES_6M, b.FP, b.COUPON_EXPENSE_6M, b.FREQUENCY_6M,
       m.pct_transactions_on_markdowns_discounts AS PCT_TXNS_ON_MKD_DISC,
       s.buys_q_03 AS BUYS_Q_03, s.coupon_q_03 AS COUPON_Q_03,
       p.ph_pfreq90d AS PH_PFREQ90D, p.ph_cfreq90d AS PH_CFREQ90D, p.ph_mredeem90d AS PH_MREDEEM90D,
       r.instore_rfm_decile AS INSTORE_RFM_DECILE, r.ecom_recency_decile AS ECOM_R_DECILE,
       r.offcoupon_rfm_decile AS OFFCOUPON_RFM_DECILE,
       m.number_of_periods_purchased AS NUM_PERIODS, m.number_of_product_groups_purchased AS NUM_PRODUCT_GROUPS,
       CAST(CASE WHEN g.presence_of_child_y = 1 THEN 1 WHEN g.presence_of_child_n = 1 THEN 2 ELSE 99 END AS BIGINT) AS PRESENCE_OF_CHILD,
       CAST(CASE WHEN g.edu_1st_1 = 1 THEN 1 WHEN g.edu_1st_2 = 1 THEN 2 WHEN g.edu_1st_3 = 1 THEN 3
                 WHEN g.edu_1st_4 = 1 THEN 4 ELSE 99 END AS BIGINT) AS EDU_1ST,
       CAST(CASE WHEN g.marital_stat_m = 1 THEN 1 WHEN g.marital_stat_s = 1 THEN 2 ELSE 99 END AS BIGINT) AS MARITAL_STAT
FROM base b
LEFT JOIN address_seasonality s ON s.address_guid = b.ADDRESS_ID AND s.fiscal_period_name = b.FP
LEFT JOIN address_promo_history p ON p.address_guid = b.ADDRESS_ID AND p.fiscal_period_name = b.FP
LEFT JOIN address_rfm r ON r.address_guid = b.ADDRESS_ID AND r.fiscal_period_name = b.FP
LEFT JOIN address_shopping_metrics m ON m.address_guid = b.ADDRESS_ID AND m.fiscal_period_name = b.FP
LEFT JOIN address_demographics g ON g.address_guid = b.ADDRESS_ID AND g.fiscal_period_name = b.FP
