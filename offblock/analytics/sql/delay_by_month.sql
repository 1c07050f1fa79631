SELECT month_start, count(*) AS flights, count(*) FILTER (arrdelay_filled >= 15) AS delayed_flights,
    avg(arrdelay_filled) AS avg_arr_delay
FROM (${monthly_fact}) WHERE completed GROUP BY month_start
