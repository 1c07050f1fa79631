WITH accepted AS (FROM (${parse_flight_lines}) WHERE reject_reason IS NULL), history AS (
    SELECT list(file_id ORDER BY landed_at, file_id) AS ids
    FROM range(1987, 2009) AS years(y) JOIN landed_files ON label = y || '.csv.bz2' GROUP BY y
), facts AS (
    (
        WITH flights AS (FROM accepted SEMI JOIN history ON file_id = ids[1])
        SELECT 'before' AS side, month_start, arrdelay_filled FROM (${monthly_fact})
    ) UNION ALL (
        WITH flights AS (FROM accepted SEMI JOIN history ON file_id = ids[-1])
        SELECT 'after', month_start, arrdelay_filled FROM (${monthly_fact})
    ) UNION ALL (
        WITH flights AS (
            FROM accepted
            WHERE file_id IN (SELECT unnest([ids[1], ids[-1]]) FROM history WHERE len(ids) > 1)
        )
        SELECT 'changed', month_start, 0 FROM (${monthly_fact})
    )
)
SELECT month_start, bool_or(side = 'changed') AS touched,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    sum(if(side = 'before', arrdelay_filled, 0)) AS arrdelay_sum_before,
    sum(if(side = 'after', arrdelay_filled, 0)) AS arrdelay_sum_after
FROM facts GROUP BY month_start
