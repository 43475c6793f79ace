-- What the customers scored as of 2021-06-30 bought in the 90 days after it, by decile.
, best AS (SELECT CUSTOMER_ID, max(P) AS P, min(DECILE) AS DECILE FROM scores WHERE P IS NOT NULL GROUP BY CUSTOMER_ID),
later AS (
    SELECT customer_id, sum(coalesce(sales, 0)) AS s FROM sold
    WHERE day BETWEEN DATE '2021-07-01' AND DATE '2021-09-28' GROUP BY customer_id
)
SELECT b.DECILE, count(*) AS CUSTOMERS, count(l.customer_id) AS BUYERS, count(l.customer_id) / count(*) AS BUY_RATE,
       CAST(coalesce(sum(l.s), 0) AS DECIMAL(28, 2)) AS SALES
FROM best b LEFT JOIN later l ON l.customer_id = b.CUSTOMER_ID GROUP BY b.DECILE
