WITH RECURSIVE hubs AS (
    SELECT origin AS hub FROM flights WHERE origin IS NOT NULL
    GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), legs AS MATERIALIZED (
    SELECT date, origin, dest, sched_dep, sched_arr FROM (${scheduled_flights})
    WHERE cancelled = 0 AND diverted = 0 AND dest IS NOT NULL AND sched_arr IS NOT NULL
), reached(date, airport, arrival, hops) USING KEY (date, airport, arrival) AS (
    SELECT DISTINCT date, dest, sched_arr, 1::BIGINT FROM legs WHERE origin = (FROM hubs)
    UNION ALL
    SELECT DISTINCT l.date, l.dest, l.sched_arr, r.hops + 1
    FROM reached r
    JOIN legs l ON l.date = r.date AND l.origin = r.airport
        AND l.sched_dep >= r.arrival + INTERVAL 30 MINUTE
    ANTI JOIN recurring.reached seen
        ON seen.date = l.date AND seen.airport = l.dest AND seen.arrival = l.sched_arr
)
SELECT date, airport, (FROM hubs) AS hub, min(arrival) AS earliest_arrival, min(hops) AS min_legs
FROM reached WHERE airport <> (FROM hubs) GROUP BY date, airport
