WITH flown AS (
    SELECT sched_dep + to_minutes(trunc(depdelay)::BIGINT - 60 * offset_hours) AS started,
        unnest(range(trunc(actualelapsedtime)::BIGINT)) AS elapsed, arrdelay >= 15 AS delayed
    FROM (${scheduled_flights}) JOIN (${airport_clock_offsets}) ON airport = origin
    WHERE cancelled = 0 AND diverted = 0 AND sched_dep IS NOT NULL
        AND abs(trunc(depdelay)) <= 10000 AND actualelapsedtime BETWEEN 1 AND 10000
), moments AS (
    SELECT moment, count(*) AS under_way,
        count(*) FILTER (enters) AS entering, count(*) FILTER (enters AND delayed) AS late
    FROM (
        SELECT *, started + to_minutes(elapsed) AS moment,
            elapsed = 0 OR minute(moment) = 0 AS enters
        FROM flown
    )
    GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour_start, sum(entering)::BIGINT AS flights,
    sum(late)::BIGINT AS delayed_flights, sum(under_way)::BIGINT AS flight_minutes,
    max(under_way) AS peak_flights
FROM moments GROUP BY hour_start
