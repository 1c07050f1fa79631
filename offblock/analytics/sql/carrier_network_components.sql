WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT uniquecarrier, year, unnest([origin, dest]) AS a, unnest([dest, origin]) AS b
    FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND origin <> dest AND uniquecarrier IS NOT NULL
        AND year IS NOT NULL
), joined(uniquecarrier, year, a, b) AS (
    SELECT DISTINCT uniquecarrier, year, a, a FROM links
    UNION
    SELECT j.uniquecarrier, j.year, j.a, l.b
    FROM joined j
    JOIN links l ON l.uniquecarrier = j.uniquecarrier AND l.year = j.year AND l.a = j.b
)
SELECT uniquecarrier, year, a AS airport, min(b) AS component, count(*) AS component_size
FROM joined GROUP BY ALL
