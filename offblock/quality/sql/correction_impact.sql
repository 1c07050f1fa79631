WITH pairs AS (
    SELECT to_json(f) AS stored, to_json(w) AS restated
    FROM flights f JOIN (${winning_corrections}) w
        USING (year, month, dayofmonth, uniquecarrier, flightnum, origin)
), declared AS (
    SELECT list({'name': column_name, 'type': column_type}) FROM (DESCRIBE flights)
    WHERE column_name NOT IN ('year', 'month', 'dayofmonth', 'uniquecarrier', 'flightnum', 'origin')
), cells AS (
    SELECT c.name, c.type, stored ->> c.name AS was, restated ->> c.name AS becomes
    FROM (SELECT *, unnest((FROM declared)) AS c FROM pairs)
)
SELECT name AS column_name, count(*) AS replaced_rows,
    count(*) FILTER (
        if(type = 'DOUBLE', TRY_CAST(was AS DOUBLE) <> TRY_CAST(becomes AS DOUBLE), was <> becomes)
    ) AS changed,
    count(becomes) FILTER (was IS NULL) AS filled,
    count(was) FILTER (becomes IS NULL) AS cleared
FROM cells GROUP BY name
