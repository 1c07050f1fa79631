SELECT *, min(year) OVER route AS first_year,
    avg_scheduled / arg_min(avg_scheduled, year) OVER route AS schedule_ratio
FROM (
    SELECT origin, dest, year, count(*) AS flights, avg(crselapsedtime) AS avg_scheduled,
        avg(actualelapsedtime) AS avg_actual, avg(crselapsedtime - actualelapsedtime) AS avg_padding
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND COLUMNS(['year', 'origin', 'dest']) IS NOT NULL
        AND crselapsedtime > 0 AND actualelapsedtime > 0
    GROUP BY ALL
)
WINDOW route AS (PARTITION BY origin, dest)
