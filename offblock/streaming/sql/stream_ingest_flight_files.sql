SELECT * EXCLUDE (line_id, reject_reason, bad_column)
FROM (${parse_flight_lines})
WHERE reject_reason IS NULL
    AND file_id IN (SELECT file_id FROM landed_files WHERE ends_with(label, '.csv.bz2'))
