WITH RECURSIVE used AS (
    SELECT origin, dest,
        round((date_diff('minute', sched_dep, sched_arr) - crselapsedtime) / 60)::BIGINT AS shift
    FROM (${scheduled_flights})
    WHERE origin <> dest AND crselapsedtime > 0 AND sched_arr IS NOT NULL
), votes AS (
    SELECT least(origin, dest) AS a, greatest(origin, dest) AS b,
        if(origin < dest, shift, -shift) AS ahead, count(*) AS n
    FROM used GROUP BY ALL
), links AS (
    SELECT a, b, first(ahead ORDER BY n DESC, ahead) AS ahead, sum(n) AS n FROM votes GROUP BY a, b
), ways AS (
    FROM links UNION ALL SELECT b, a, -ahead, n FROM links
), reached(airport, hub, hops, offset_hours) USING KEY (airport) AS (
    (
        SELECT origin, origin, 0::BIGINT, 0::BIGINT
        FROM used GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
    )
    UNION ALL
    SELECT b, hub, hops + 1, first(offset_hours + ahead ORDER BY n DESC, a)
    FROM reached JOIN ways ON a = airport
    WHERE b NOT IN (SELECT airport FROM recurring.reached)
    GROUP BY b, hub, hops
)
FROM reached
