WITH timed AS (
    FROM (${scheduled_flights})
    WHERE sched_dep IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
), waits AS (
    SELECT origin, year, (
        SELECT min(date_diff('minute', lost.sched_dep, later.sched_dep))
        FROM timed later
        WHERE later.origin = lost.origin AND later.dest = lost.dest
            AND later.cancelled = 0 AND later.diverted = 0
            AND date_diff('minute', lost.sched_dep, later.sched_dep) BETWEEN 1 AND 1440
    ) AS minutes
    FROM timed lost WHERE cancelled = 1
)
SELECT origin, year, count(*) AS cancelled_flights, count(minutes) AS with_alternative,
    avg(minutes) AS avg_wait_minutes
FROM waits GROUP BY ALL
