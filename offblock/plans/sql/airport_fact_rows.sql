SELECT iata, count(*) AS n
FROM (SELECT unnest(list_distinct([origin, dest])) AS iata FROM (${build_fact}))
GROUP BY iata
