WITH loads AS (
    SELECT file_id, count(*) AS n, sum(arrdelay) AS minutes
    FROM (${parse_flight_lines}) WHERE reject_reason IS NULL GROUP BY file_id
), history AS (
    SELECT y AS file_year, list(file_id ORDER BY landed_at, file_id) AS ids
    FROM range(1987, 2009) AS years(y) JOIN landed_files ON label = y || '.csv.bz2' GROUP BY y
)
SELECT file_year, len(ids) AS deliveries, ids[-1] AS file_id, ifnull(b.n, 0) AS rows_before,
    ifnull(a.n, 0) AS rows_after, a.minutes AS arrdelay_sum
FROM history LEFT JOIN loads b ON b.file_id = ids[1] LEFT JOIN loads a ON a.file_id = ids[-1]
