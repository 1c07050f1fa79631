SELECT * EXCLUDE (delays), len([d FOR d IN delays IF d > p75 + 1.5 * (p75 - p25)]) AS high_outliers
FROM (
    SELECT *, delays[ceil(25 * flights / 100)::BIGINT] AS p25,
        delays[ceil(50 * flights / 100)::BIGINT] AS p50,
        delays[ceil(75 * flights / 100)::BIGINT] AS p75,
        delays[ceil(95 * flights / 100)::BIGINT] AS p95,
        delays[ceil(99 * flights / 100)::BIGINT] AS p99
    FROM (
        SELECT uniquecarrier, year, count(*) AS flights, list(arrdelay ORDER BY arrdelay) AS delays
        FROM flights WHERE cancelled = 0 AND diverted = 0 AND arrdelay IS NOT NULL GROUP BY ALL
    )
)
