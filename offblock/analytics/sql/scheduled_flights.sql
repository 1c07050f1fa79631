WITH timed AS (
    SELECT *,
        date + to_minutes(if(crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60,
            crsdeptime // 100 * 60 + crsdeptime % 100, NULL)) AS sched_dep,
        sched_dep + to_minutes(if(abs(trunc(crselapsedtime)) <= 10000,
            trunc(crselapsedtime), NULL)::BIGINT) AS expected,
        expected::DATE + to_minutes(if(crsarrtime BETWEEN 0 AND 2400 AND crsarrtime % 100 < 60,
            crsarrtime // 100 * 60 + crsarrtime % 100, NULL)) AS same_day
    FROM (${stage_flights})
)
SELECT * EXCLUDE (expected, same_day), CASE
    WHEN same_day >= expected + INTERVAL 12 HOUR THEN same_day - INTERVAL 1 DAY
    WHEN same_day < expected - INTERVAL 12 HOUR THEN same_day + INTERVAL 1 DAY
    ELSE same_day
END AS sched_arr
FROM timed
