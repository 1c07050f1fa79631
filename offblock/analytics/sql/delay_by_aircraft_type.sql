SELECT plane_manufacturer, plane_aircraft_type, plane_engine_type, count(*) AS flights,
    count(DISTINCT tailnum) AS aircraft, count(*) FILTER (cancelled = 1) / count(*) AS cancel_rate,
    avg((arrdelay_filled >= 15)::INT) FILTER (completed) AS delay_rate,
    avg(arrdelay_filled) FILTER (completed) AS avg_arr_delay
FROM (${monthly_fact}) GROUP BY ALL
