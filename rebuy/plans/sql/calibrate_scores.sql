-- Isotonic fit by its min-max formula, over the scored extract: the value at a score is the highest, over
-- all ranges that begin at or below it, of the lowest mean of those that end at or above it.
, rates AS (
    SELECT P, count(*) AS n, sum(TARGET) AS s, row_number() OVER (ORDER BY P) AS i
    FROM scored WHERE TARGET IS NOT NULL AND P IS NOT NULL GROUP BY P
),
sums AS (SELECT P, i, sum(n) OVER (ORDER BY i) AS n, sum(s) OVER (ORDER BY i) AS s, n AS own_n, s AS own_s FROM rates),
means AS (
    SELECT a.i AS a, b.i AS b, (b.s - a.s + a.own_s) / (b.n - a.n + a.own_n) AS m FROM sums a JOIN sums b ON a.i <= b.i
),
lowest AS (SELECT a, b, min(m) OVER (PARTITION BY a ORDER BY b DESC) AS m FROM means),
curve AS (SELECT r.P, max(l.m) AS v FROM lowest l JOIN rates r ON r.i = l.b GROUP BY r.P),
near AS (
    SELECT s.P, (SELECT max(P) FROM curve c WHERE c.P <= s.P) AS lo, (SELECT min(P) FROM curve c WHERE c.P >= s.P) AS hi
    FROM (SELECT DISTINCT P FROM scored) s
),
fitted AS (
    SELECT n.P, CASE WHEN l.v IS NULL THEN h.v WHEN h.v IS NULL OR h.P = l.P THEN l.v
                     ELSE l.v + (h.v - l.v) * (n.P - l.P) / (h.P - l.P) END AS v
    FROM near n LEFT JOIN curve l ON l.P = n.lo LEFT JOIN curve h ON h.P = n.hi
)
SELECT s.CUSTOMER_ID, s.COHORT, s.PREVIOUS_PURCHASE, s.P, f.v AS CALIBRATED FROM scored s LEFT JOIN fitted f ON f.P = s.P
