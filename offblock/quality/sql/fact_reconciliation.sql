WITH copies AS (
    SELECT *, greatest(1, (SELECT count(*) FROM airports WHERE iata = f.origin))
        * greatest(1, (SELECT count(*) FROM airports WHERE iata = f.dest))
        * greatest(1, (SELECT count(*) FROM carriers WHERE code = f.uniquecarrier))
        * greatest(1, (SELECT count(*) FROM plane_data p WHERE p.tailnum = f.tailnum)) AS n
    FROM (${stage_flights}) f
)
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS flight_rows,
    sum(n)::BIGINT AS fact_rows, count(*) FILTER (n > 1) AS multiplied_flights,
    max(n) AS max_copies,
    sum(if(deptime IS NULL, n, 0))::BIGINT AS filled_deptime,
    sum(if(arrtime IS NULL, n, 0))::BIGINT AS filled_arrtime,
    sum(if(arrdelay IS NULL, n, 0))::BIGINT AS filled_arrdelay,
    sum(if(depdelay IS NULL, n, 0))::BIGINT AS filled_depdelay
FROM copies GROUP BY month_start
