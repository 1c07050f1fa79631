SELECT * EXCLUDE (date, diversion_status, cancellation_status, cancellation_code_description)
FROM (${stage_flights})
WHERE date IS NULL AND year IS NOT NULL AND month IS NOT NULL AND dayofmonth IS NOT NULL
