-- Sales that count, each with every customer linked to it (DuckDB dialect).
SELECT l.customer_id, t.transaction_booked_date AS day, t.sales
FROM transactions t
JOIN txn_customer l ON t.transaction_guid = l.trans_id
WHERE t.concept_format_id = 1 AND t.gross_sales IS NOT NULL
  AND t.sales_transaction_type_code IN ('S', 'M') AND l.customer_id > 0
