-- Address deciles for 24 monthly periods, over paired (customer_id, day, sales).
, ends AS (
    SELECT strftime(m, '%YP%m') AS period, CAST(m - INTERVAL 11 MONTH AS DATE) AS low, last_day(m) AS high
    FROM (SELECT unnest(generate_series(DATE '2019-09-01', DATE '2021-08-01', INTERVAL 1 MONTH)) AS m)
),
lives AS (
    SELECT DISTINCT customer_id, address_id FROM customer_address
    WHERE customer_purge_ind = 'N' AND customer_id > 0 AND address_id > 0
),
seen AS (
    SELECT l.address_id, e.period, e.high - max(p.day) AS recency, count(DISTINCT p.day) AS frequency,
           CAST(coalesce(sum(p.sales), 0) AS DECIMAL(28, 2)) AS money
    FROM paired p JOIN lives l USING (customer_id) JOIN ends e ON p.day BETWEEN e.low AND e.high
    GROUP BY l.address_id, e.period, e.high
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY period) AS n,
           rank() OVER (PARTITION BY period ORDER BY recency) - 1 AS r,
           rank() OVER (PARTITION BY period ORDER BY frequency DESC) - 1 AS f,
           rank() OVER (PARTITION BY period ORDER BY money DESC) - 1 AS m
    FROM seen
),
deciles AS (SELECT *, 1 + 10 * r // n AS rd, 1 + 10 * f // n AS fd, 1 + 10 * m // n AS md FROM placed)
SELECT address_id AS address_guid, period AS fiscal_period_name, CAST(recency AS INTEGER) AS RECENCY_DAYS,
       frequency AS FREQUENCY, money AS MONETARY, rd AS RECENCY_DECILE, fd AS FREQUENCY_DECILE, md AS MONETARY_DECILE,
       1 + 10 * (rank() OVER (PARTITION BY period ORDER BY rd + fd + md) - 1) // n AS RFM_DECILE
FROM deciles
