SELECT *, count(DISTINCT correction_id) OVER flight AS version_count
FROM flight_corrections
WHERE COLUMNS(['year', 'month', 'dayofmonth', 'uniquecarrier', 'flightnum', 'origin']) IS NOT NULL
WINDOW flight AS (PARTITION BY year, month, dayofmonth, uniquecarrier, flightnum, origin)
QUALIFY row_number() OVER (flight ORDER BY received_at DESC, correction_id DESC) = 1
