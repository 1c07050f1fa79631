SELECT month_start, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (diverted = 1) AS diverted_flights,
    count(*) FILTER ('Unknown' IN (cancellation_status, diversion_status)) AS unknown_flights,
    cancelled_flights / count(*) AS cancel_rate, diverted_flights / count(*) AS divert_rate
FROM (${monthly_fact}) GROUP BY month_start
