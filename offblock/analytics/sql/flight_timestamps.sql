SELECT date, uniquecarrier, flightnum, origin, dest, sched_dep, sched_arr,
    sched_dep + to_minutes(if(cancelled = 0 AND abs(trunc(depdelay)) <= 10000,
        trunc(depdelay), NULL)::BIGINT) AS actual_dep,
    sched_arr + to_minutes(if(cancelled = 0 AND diverted = 0 AND abs(trunc(arrdelay)) <= 10000,
        trunc(arrdelay), NULL)::BIGINT) AS actual_arr
FROM (${scheduled_flights})
