SELECT tailnum, count(*) AS legs, sum(ifnull(distance, 0))::BIGINT AS total_miles,
    min(sched_dep) AS first_departure, max(sched_dep) AS last_departure,
    first(dest ORDER BY sched_dep DESC, dest) AS last_airport,
    first(arrdelay ORDER BY sched_dep DESC, dest, arrdelay DESC NULLS LAST) AS last_arr_delay
FROM (${scheduled_flights})
WHERE cancelled = 0 AND diverted = 0 AND dest IS NOT NULL AND sched_dep IS NOT NULL
    AND tailnum <> 'UNKNOWN'
GROUP BY tailnum
