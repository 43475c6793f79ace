-- Kaplan-Meier curve of waits between purchases, over paired (customer_id, day, sales).
, days AS (SELECT DISTINCT customer_id, day FROM paired WHERE day <= DATE '2021-09-30'),
waits AS (
    SELECT coalesce((SELECT min(n.day) FROM days n WHERE n.customer_id = d.customer_id AND n.day > d.day), DATE '2021-09-30') - d.day AS len,
           EXISTS (SELECT 1 FROM days n WHERE n.customer_id = d.customer_id AND n.day > d.day) AS returned
    FROM days d
),
steps AS (SELECT len, count(*) AS r FROM waits WHERE returned GROUP BY len),
risks AS (SELECT s.len, s.r, (SELECT count(*) FROM waits w WHERE w.len >= s.len) AS n FROM steps s)
SELECT CAST(a.len AS INTEGER) AS DAYS, a.n AS AT_RISK, a.r AS RETURNS,
       (SELECT product(1 - b.r / b.n) FROM risks b WHERE b.len <= a.len) AS NOT_RETURNED
FROM risks a
