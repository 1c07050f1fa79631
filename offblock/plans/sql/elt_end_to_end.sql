WITH ingested AS (${ingest_yearly_flights})
FROM (
    WITH flights AS (FROM ingested), airports AS (${ingest_airports}),
        carriers AS (${ingest_carriers}), plane_data AS (${ingest_plane_data})
    SELECT month_start, count(*) AS fact_rows, count(*) FILTER (cancelled = 1) AS cancelled_rows,
        count(origin_airport_name) AS with_origin, count(dest_airport_name) AS with_dest,
        count(carrier_description) AS with_carrier, count(plane_type) AS with_plane,
        avg(arrdelay_filled) FILTER (completed) AS avg_arr_delay
    FROM (${monthly_fact}) GROUP BY month_start
)
