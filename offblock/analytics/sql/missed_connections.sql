WITH legs AS (FROM (${scheduled_flights}) WHERE sched_arr IS NOT NULL), inbound AS (
    SELECT *, unnest([sched_arr::DATE, sched_arr::DATE + 1]) AS onward_day FROM legs
)
SELECT i.dest AS airport, i.year, count(*) AS connections,
    count(*) FILTER (
        i.cancelled = 1 OR o.cancelled = 1 OR i.diverted = 1
        OR date_diff('minute', i.sched_arr, o.sched_dep) + ifnull(o.depdelay, 0)
            - ifnull(i.arrdelay, 0) < 30
    ) AS missed,
    missed / connections AS missed_rate
FROM inbound i
JOIN legs o ON o.uniquecarrier = i.uniquecarrier AND o.origin = i.dest
    AND o.sched_dep::DATE = i.onward_day
WHERE o.dest <> i.origin AND date_diff('minute', i.sched_arr, o.sched_dep) BETWEEN 45 AND 180
GROUP BY i.dest, i.year
