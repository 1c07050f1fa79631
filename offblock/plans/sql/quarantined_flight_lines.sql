SELECT y AS file_year, c.file_id, c.label, reject_reason, bad_column,
    array_to_string(f.fields, ',') AS line
FROM range(1987, 2009) AS years(y)
JOIN (${chosen_files}) c ON c.label = y || '.csv.bz2'
JOIN (${parse_flight_lines}) p ON p.file_id = c.file_id
JOIN (${flight_fields}) f ON f.line_id = p.line_id
WHERE reject_reason IS NOT NULL
