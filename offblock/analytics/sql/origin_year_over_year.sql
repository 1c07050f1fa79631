WITH months AS (
    SELECT origin, month_start, count(*) AS flights,
        avg(delayed::INT) FILTER (arrived) AS delay_rate
    FROM (${dated_flights}) WHERE origin IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.flights AS prior_flights, p.delay_rate AS prior_delay_rate,
    m.flights / p.flights AS traffic_ratio, m.delay_rate - p.delay_rate AS delay_rate_change
FROM months m
LEFT JOIN months p ON p.origin = m.origin AND p.month_start + INTERVAL 1 YEAR = m.month_start
