SELECT least(origin_airport_city, dest_airport_city) AS city_a,
    greatest(origin_airport_city, dest_airport_city) AS city_b,
    count(*) FILTER (outward) AS flights_ab, count(*) FILTER (NOT outward) AS flights_ba,
    avg(arrdelay_filled) FILTER (completed AND outward) AS avg_arr_delay_ab,
    avg(arrdelay_filled) FILTER (completed AND NOT outward) AS avg_arr_delay_ba
FROM (SELECT *, origin_airport_city < dest_airport_city AS outward FROM (${monthly_fact}))
WHERE origin_airport_city <> dest_airport_city GROUP BY ALL
