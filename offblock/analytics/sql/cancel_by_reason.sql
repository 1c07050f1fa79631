SELECT cancellation_code_description, count(*) AS cancelled_flights,
    count(*) / sum(count(*)) OVER () AS share
FROM (${build_fact}) WHERE cancellation_status = 'Yes' GROUP BY cancellation_code_description
