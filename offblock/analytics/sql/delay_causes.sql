SELECT month_start, cause, sum(minutes) AS delay_minutes,
    count(*) FILTER (minutes > 0) AS affected_flights,
    sum(minutes) / nullif(sum(sum(minutes)) OVER (PARTITION BY month_start), 0) AS share
FROM (
    SELECT month_start, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
        unnest([carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay]) AS minutes
    FROM (${monthly_fact})
)
GROUP BY month_start, cause
