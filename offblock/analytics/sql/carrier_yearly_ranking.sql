WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY on_time_rate DESC) AS on_time_rank
    FROM (
        SELECT year, uniquecarrier, carrier_name, count(*) AS flights,
            count(*) FILTER (cancelled = 0 AND diverted = 0 AND arrdelay < 15) / count(*)
                AS on_time_rate
        FROM flights
        JOIN (SELECT code, min(description) AS carrier_name FROM carriers GROUP BY code)
            ON code = uniquecarrier
        WHERE year IS NOT NULL GROUP BY ALL
    )
)
SELECT r.*, p.on_time_rank AS prior_rank
FROM ranked r
LEFT JOIN ranked p ON p.uniquecarrier = r.uniquecarrier AND p.year::HUGEINT + 1 = r.year
