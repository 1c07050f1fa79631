SELECT year(date) AS flight_year, count(*) AS flights,
    avg((arrdelay_filled >= 15)::INT) AS arr_delay_rate,
    avg((depdelay_filled >= 15)::INT) AS dep_delay_rate,
    avg((greatest(arrdelay_filled, depdelay_filled) >= 15)::INT) AS any_delay_rate
FROM (${monthly_fact}) WHERE completed GROUP BY flight_year
