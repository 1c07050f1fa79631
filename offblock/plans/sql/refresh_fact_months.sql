WITH corrected AS (${upsert_flight_corrections}), earlier AS (
    SELECT month_start, count(*) AS n FROM (${monthly_fact}) GROUP BY month_start
), touched AS (
    WITH flights AS (FROM corrected WHERE change_kind <> 'kept')
    SELECT DISTINCT date_trunc('month', date)::DATE AS month_start, true AS hit
    FROM (${stage_flights})
), later AS (
    WITH flights AS (FROM corrected)
    SELECT month_start, count(*) AS rows_after, count(*) FILTER (cancelled = 1) AS cancelled_after,
        sum(arrdelay_filled) AS arrdelay_sum_after
    FROM (${monthly_fact}) GROUP BY month_start
)
SELECT l.month_start, ifnull(hit, false) AS rewritten, ifnull(n, 0) AS rows_before,
    l.* EXCLUDE (month_start)
FROM later l
LEFT JOIN earlier e ON e.month_start IS NOT DISTINCT FROM l.month_start
LEFT JOIN touched t ON t.month_start IS NOT DISTINCT FROM l.month_start
