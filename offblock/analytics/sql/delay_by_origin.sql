SELECT origin_airport_city, origin, origin_airport_latitude, origin_airport_longitude,
    count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
    avg(depdelay_filled) FILTER (cancelled = 0) AS avg_dep_delay
FROM (${build_fact}) GROUP BY ALL
