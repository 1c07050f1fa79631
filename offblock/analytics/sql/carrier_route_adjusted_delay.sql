WITH cells AS (
    SELECT uniquecarrier, origin, dest, year, month,
        count(*) AS n, count(*) FILTER (delayed) AS late
    FROM (${dated_flights}) WHERE arrived GROUP BY ALL
), compared AS (
    SELECT c.*, sum(r.late) / sum(r.n) AS rival_rate
    FROM cells c JOIN cells r USING (origin, dest, year, month)
    WHERE r.uniquecarrier <> c.uniquecarrier GROUP BY ALL
)
SELECT uniquecarrier, year,
    sum(n)::BIGINT AS compared_flights, sum(late)::BIGINT AS delayed_flights,
    sum(n * rival_rate) AS expected_delayed,
    delayed_flights / nullif(expected_delayed, 0) AS delay_ratio
FROM compared GROUP BY uniquecarrier, year
