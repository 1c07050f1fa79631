WITH bad AS (
    SELECT origin, date, count(*) AS n,
        count(*) FILTER (cancelled = 1 OR depdelay >= 15) AS troubled
    FROM (${dated_flights}) WHERE origin IS NOT NULL GROUP BY origin, date HAVING 3 * troubled >= n
), marked AS (
    SELECT *, lag(date) OVER (PARTITION BY origin ORDER BY date) IS DISTINCT FROM date - 1 AS opens
    FROM bad
)
SELECT origin, first_date, max(date) AS last_date, count(*) AS streak_days,
    sum(n)::BIGINT AS flights, sum(troubled)::BIGINT AS troubled_flights
FROM (
    SELECT *, max(date) FILTER (opens) OVER (PARTITION BY origin ORDER BY date) AS first_date
    FROM marked
)
GROUP BY origin, first_date HAVING count(*) >= 2
