SELECT date, ifnull(deptime, -1) AS deptime_filled, crsdeptime,
    ifnull(arrtime, -1) AS arrtime_filled, crsarrtime,
    uniquecarrier, c.description AS carrier_description, flightnum, f.tailnum,
    p.type AS plane_type, p.manufacturer AS plane_manufacturer,
    p.engine_type AS plane_engine_type, p.aircraft_type AS plane_aircraft_type,
    actualelapsedtime, crselapsedtime, airtime,
    ifnull(arrdelay, 0) AS arrdelay_filled, ifnull(depdelay, 0) AS depdelay_filled, distance,
    origin, o.airport AS origin_airport_name, o.lat AS origin_airport_latitude,
    o.long AS origin_airport_longitude, o.city AS origin_airport_city,
    dest, d.airport AS dest_airport_name, d.long AS dest_airport_longitude,
    d.lat AS dest_airport_latitude, d.city AS dest_airport_city,
    diversion_status, diverted, cancellation_status, cancelled, cancellation_code_description,
    carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay
FROM (${stage_flights}) f
LEFT JOIN airports o ON o.iata = f.origin
LEFT JOIN airports d ON d.iata = f.dest
LEFT JOIN carriers c ON c.code = f.uniquecarrier
LEFT JOIN plane_data p ON p.tailnum = f.tailnum
