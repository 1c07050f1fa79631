WITH positions AS (
    SELECT iata, radians(lat) AS phi, radians(long) AS lam
    FROM airports
    WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
        AND iata IN (SELECT origin FROM flights UNION SELECT dest FROM flights)
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY lat, long) = 1
)
SELECT a.iata AS origin, b.iata AS dest, 2 * 3958.8 * asin(least(1, sqrt(
    sin((b.phi - a.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ** 2
))) AS miles
FROM positions a, positions b
