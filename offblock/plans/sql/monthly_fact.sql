SELECT *, date_trunc('month', date)::DATE AS month_start,
    cancelled = 0 AND diverted = 0 AS completed
FROM (${build_fact})
