SELECT origin, dest, count(*) AS flights,
    first(distance ORDER BY reports DESC, distance) AS usual_distance, miles AS great_circle_miles,
    if(miles IS NULL, NULL, count(*) FILTER (abs(distance - miles) > 25)) AS off_flights
FROM (SELECT *, count(distance) OVER (PARTITION BY origin, dest, distance) AS reports FROM flights)
LEFT JOIN (${airport_distances}) USING (origin, dest)
WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest, miles
