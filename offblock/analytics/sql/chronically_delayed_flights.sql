SELECT *, count(*) OVER (PARTITION BY uniquecarrier, flightnum, origin, dest ORDER BY month_start)
    AS chronic_months
FROM (
    SELECT uniquecarrier, flightnum, origin, dest, month_start, count(*) AS flights,
        count(*) FILTER (cancelled = 1 OR arrdelay >= 15) AS bad_flights,
        avg(arrdelay) AS avg_arr_delay
    FROM (${dated_flights})
    WHERE COLUMNS(['uniquecarrier', 'flightnum', 'origin', 'dest']) IS NOT NULL GROUP BY ALL
)
WHERE flights >= 10 AND bad_flights > flights / 2
