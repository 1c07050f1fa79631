SELECT origin, if(crowd = 0, 0, 2 ** floor(log2(crowd + 0.5)))::BIGINT AS crowd_band,
    count(*) AS flights, avg(crowd) AS avg_crowd,
    avg(depdelay) FILTER (cancelled = 0) AS avg_dep_delay,
    avg(taxiout) FILTER (cancelled = 0) AS avg_taxi_out
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY origin ORDER BY sched_dep
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
    ) - 1 AS crowd
    FROM (${scheduled_flights}) WHERE origin IS NOT NULL AND sched_dep IS NOT NULL
)
GROUP BY ALL
