SELECT *, date_trunc('month', date)::DATE AS month_start,
    ifnull(cancelled = 0 AND diverted = 0 AND arrdelay IS NOT NULL, false) AS arrived,
    arrived AND arrdelay >= 15 AS delayed
FROM (${stage_flights}) WHERE date IS NOT NULL
