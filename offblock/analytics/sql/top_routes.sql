SELECT row_number() OVER (ORDER BY count(*) DESC, origin, dest) AS route_rank, origin, dest,
    count(*) AS flights
FROM (${build_fact}) WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest
QUALIFY route_rank <= 20
