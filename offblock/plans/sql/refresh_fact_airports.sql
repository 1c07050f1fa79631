WITH edition AS (${ingest_airports}),
    earlier AS (SELECT * EXCLUDE (country) FROM airports),
    later AS (SELECT * EXCLUDE (country) FROM edition),
    used_before AS (${airport_fact_rows}),
    used_after AS (WITH airports AS (FROM edition) FROM (${airport_fact_rows})),
    changed AS (
        SELECT DISTINCT iata,
            (SELECT count(*) FROM earlier e WHERE e.iata = d.iata) AS old_rows,
            (SELECT count(*) FROM later l WHERE l.iata = d.iata) AS new_rows
        FROM ((FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier)) d
        WHERE iata IS NOT NULL
    )
SELECT iata,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END
        AS change_kind,
    old_rows, new_rows, ifnull(b.n, 0) AS fact_rows_before, ifnull(a.n, 0) AS fact_rows_after
FROM changed LEFT JOIN used_before b USING (iata) LEFT JOIN used_after a USING (iata)
