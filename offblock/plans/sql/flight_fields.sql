-- In Latin-1, each byte is the code point of its character.
SELECT line_id, file_id, label, string_split(lower(header_line), ',') AS names,
    string_split(array_to_string(
        [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(line), '..')], ''
    ), ',') AS fields
FROM flight_lines JOIN landed_files USING (file_id)
WHERE octet_length(line) > 0
