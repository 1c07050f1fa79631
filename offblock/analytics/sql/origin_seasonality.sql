WITH rates AS (
    SELECT origin, month, count(*) AS flights,
        count(*) FILTER (cancelled = 1) / count(*) AS cancel_rate,
        avg(delayed::INT) FILTER (arrived) AS delay_rate
    FROM (${dated_flights}) WHERE origin IS NOT NULL GROUP BY origin, ROLLUP (month)
)
SELECT m.*, m.cancel_rate / nullif(o.cancel_rate, 0) AS cancel_index,
    m.delay_rate / nullif(o.delay_rate, 0) AS delay_index
FROM rates m JOIN rates o USING (origin) WHERE m.month IS NOT NULL AND o.month IS NULL
