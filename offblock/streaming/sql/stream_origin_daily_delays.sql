SELECT origin, date, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (cancelled = 0 AND depdelay >= 15) AS late_departures,
    avg(depdelay) FILTER (cancelled = 0) AS avg_dep_delay,
    max(depdelay) FILTER (cancelled = 0) AS max_dep_delay
FROM (${dated_flights}) WHERE origin IS NOT NULL
GROUP BY origin, date
