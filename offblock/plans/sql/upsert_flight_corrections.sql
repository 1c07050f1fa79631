WITH winners AS (SELECT * EXCLUDE (received_at, version_count) FROM (${winning_corrections}))
SELECT *, NULL::BIGINT AS correction_id, 'kept' AS change_kind
FROM flights ANTI JOIN winners USING (year, month, dayofmonth, uniquecarrier, flightnum, origin)
UNION ALL BY NAME
SELECT *, 'updated' AS change_kind
FROM winners SEMI JOIN flights USING (year, month, dayofmonth, uniquecarrier, flightnum, origin)
UNION ALL BY NAME
SELECT *, 'inserted' AS change_kind
FROM winners ANTI JOIN flights USING (year, month, dayofmonth, uniquecarrier, flightnum, origin)
