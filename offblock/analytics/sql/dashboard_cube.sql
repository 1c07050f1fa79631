SELECT grouping(flight_year, uniquecarrier, origin_airport_city)::BIGINT AS total_level,
    flight_year, uniquecarrier, origin_airport_city, count(*) AS flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (completed) AS completed_flights,
    count(*) FILTER (completed AND arrdelay_filled >= 15) AS delayed_flights,
    avg(arrdelay_filled) FILTER (completed) AS avg_arr_delay, count(DISTINCT dest) AS destinations
FROM (SELECT *, year(date) AS flight_year FROM (${monthly_fact}))
GROUP BY CUBE (flight_year, uniquecarrier, origin_airport_city)
HAVING count(*) > 0
