WITH rates AS (
    SELECT origin, count(*) FILTER (depdelay >= 15) / count(*) AS rate
    FROM flights WHERE cancelled = 0 AND depdelay IS NOT NULL GROUP BY origin
)
SELECT d.origin, d.dest AS alternative, miles, a.rate AS origin_late_rate,
    b.rate AS alternative_late_rate, b.rate < a.rate AS is_better
FROM (${airport_distances}) d
JOIN rates a ON a.origin = d.origin JOIN rates b ON b.origin = d.dest
WHERE d.origin <> d.dest AND miles <= 100
