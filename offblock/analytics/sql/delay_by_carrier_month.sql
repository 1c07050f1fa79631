SELECT uniquecarrier, carrier_description, month_start, count(*) AS flights,
    avg(arrdelay_filled) AS avg_arr_delay
FROM (${monthly_fact}) WHERE completed GROUP BY ALL
