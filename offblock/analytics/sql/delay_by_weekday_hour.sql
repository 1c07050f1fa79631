SELECT isodow(sched_dep) AS dep_weekday, hour(sched_dep) AS dep_hour, count(*) AS flights,
    count(*) FILTER (cancelled = 1) / count(*) AS cancel_rate,
    avg((arrdelay >= 15)::INT) FILTER (cancelled = 0 AND diverted = 0) AS delay_rate,
    avg(arrdelay) FILTER (cancelled = 0 AND diverted = 0) AS avg_arr_delay
FROM (${scheduled_flights}) GROUP BY ALL
