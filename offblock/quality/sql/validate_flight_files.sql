WITH judged AS (
    SELECT p.line_id, reject_reason, reject_reason IS NULL AS accepted, year,
        len(fields) < len(names) AS short
    FROM (${parse_flight_lines}) p JOIN (${flight_fields}) USING (line_id)
)
SELECT file_id, label, count(line) AS total_lines,
    count(*) FILTER (octet_length(line) = 0) AS empty_lines,
    count(*) FILTER (reject_reason = 'surplus_fields') AS surplus_lines,
    count(*) FILTER (reject_reason = 'bad_number') AS bad_number_lines,
    count(*) FILTER (accepted) AS accepted_lines,
    count(*) FILTER (accepted AND short) AS short_lines,
    count(*) FILTER (accepted AND year::VARCHAR <> label[:4]) AS other_year_lines,
    29 - len(list_intersect(
        string_split(lower(header_line), ','), (SELECT list(column_name) FROM (DESCRIBE flights))
    )) AS missing_columns,
    count(reject_reason) = 0 AS passes
FROM landed_files LEFT JOIN flight_lines USING (file_id) LEFT JOIN judged USING (line_id)
WHERE ends_with(label, '.csv.bz2')
GROUP BY file_id, label, header_line
