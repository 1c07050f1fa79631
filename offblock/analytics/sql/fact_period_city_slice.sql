WITH period AS (FROM (${build_fact}) WHERE date BETWEEN DATE '2007-06-15' AND DATE '2008-01-20')
SELECT date, origin, origin_airport_city, count(*) AS flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    avg(depdelay_filled) FILTER (cancelled = 0) AS avg_dep_delay
FROM period
WHERE origin_airport_city = (
    SELECT origin_airport_city FROM period WHERE origin_airport_city IS NOT NULL
    GROUP BY origin_airport_city ORDER BY count(*) DESC, origin_airport_city LIMIT 1
)
GROUP BY ALL
