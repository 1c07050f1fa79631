SELECT year, month, dayofmonth, uniquecarrier, flightnum, origin, count(*) AS row_count,
    count(DISTINCT f) AS version_count, if(version_count = 1, 'copies', 'conflict') AS kind,
    min(arrdelay) AS min_arrdelay, max(arrdelay) AS max_arrdelay
FROM flights f
WHERE COLUMNS(['year', 'month', 'dayofmonth', 'uniquecarrier', 'flightnum', 'origin']) IS NOT NULL
GROUP BY year, month, dayofmonth, uniquecarrier, flightnum, origin HAVING count(*) > 1
