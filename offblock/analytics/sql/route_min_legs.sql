WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT uniquecarrier AS carrier, origin, dest FROM flights
    WHERE cancelled = 0 AND diverted = 0 AND origin <> dest AND uniquecarrier IS NOT NULL
), trips(carrier, origin, dest, hops) USING KEY (carrier, origin, dest) AS (
    SELECT *, 1::BIGINT FROM links
    UNION ALL
    SELECT DISTINCT t.carrier, t.origin, l.dest, t.hops + 1
    FROM trips t
    JOIN links l ON l.carrier = t.carrier AND l.origin = t.dest
    ANTI JOIN recurring.trips seen
        ON seen.carrier = t.carrier AND seen.origin = t.origin AND seen.dest = l.dest
)
SELECT origin, dest, min(hops) AS min_legs, first(carrier ORDER BY hops, carrier) AS best_carrier,
    count(*) AS carrier_count
FROM trips WHERE origin <> dest GROUP BY origin, dest
