WITH lines AS (
    SELECT 'airports.csv' AS label, * FROM airport_lines
    UNION ALL SELECT 'carriers.csv', * FROM carrier_lines
    UNION ALL SELECT 'plane-data.csv', * FROM plane_lines
), split AS (
    SELECT label, line, string_split(lower(header_line), ',') AS names,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM lines JOIN (${chosen_files}) USING (label, file_id)
    WHERE line <> ''
)
SELECT label, names, [
    if(list_contains(${null_tokens}, text), NULL, text)
    FOR text IN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN raw]
] AS fields
FROM split
WHERE array_to_string(raw, ',') = line AND len(raw) <= len(names)
