SELECT y AS file_year, p.* EXCLUDE (line_id, file_id, reject_reason, bad_column)
FROM range(1987, 2009) AS years(y)
JOIN (${chosen_files}) c ON c.label = y || '.csv.bz2'
JOIN (${parse_flight_lines}) p ON p.file_id = c.file_id
WHERE reject_reason IS NULL
