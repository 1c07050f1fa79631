SELECT *,
    CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, dayofmonth)) END AS date,
    CASE diverted WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS diversion_status,
    CASE cancelled WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE 'Unknown' END AS cancellation_status,
    coalesce(
        MAP {'A': 'Carrier', 'B': 'Weather', 'C': 'NAS', 'D': 'Security'}[cancellationcode],
        'Unknown'
    ) AS cancellation_code_description
FROM flights
