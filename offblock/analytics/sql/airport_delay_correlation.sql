WITH daily AS (
    SELECT origin, date, avg(depdelay) AS delay FROM (${dated_flights})
    WHERE cancelled = 0 AND depdelay IS NOT NULL GROUP BY origin, date
)
SELECT a.origin AS origin_a, b.origin AS origin_b, count(*) AS common_days,
    CASE WHEN min(a.delay) = max(a.delay) OR min(b.delay) = max(b.delay) THEN NULL
        WHEN abs(corr(a.delay, b.delay)) < 1e-9 THEN 0 ELSE corr(a.delay, b.delay)
    END AS correlation
FROM daily a JOIN daily b ON a.date = b.date AND a.origin < b.origin
GROUP BY a.origin, b.origin HAVING count(*) >= 10
