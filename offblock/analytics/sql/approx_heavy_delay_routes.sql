SELECT uniquecarrier, origin, dest, count(*) AS delayed_flights,
    (sum(count(*)) OVER ())::BIGINT AS total_delayed
FROM flights
WHERE cancelled = 0 AND diverted = 0 AND arrdelay >= 15
    AND COLUMNS(['uniquecarrier', 'origin', 'dest']) IS NOT NULL
GROUP BY uniquecarrier, origin, dest
QUALIFY delayed_flights >= 4e-4 * total_delayed
