WITH chosen AS (${chosen_files}), records AS (
    SELECT c.label, names, fields, (SELECT list(column_name) FROM (DESCRIBE flights)) AS declared,
        'tailnum' AS key_name
    FROM chosen c JOIN (${flight_fields}) USING (file_id)
    JOIN (${parse_flight_lines}) USING (line_id)
    WHERE reject_reason IS NULL AND c.label IN (SELECT y || '.csv.bz2' FROM range(1987, 2009) t(y))
    UNION ALL
    SELECT label, names, fields, declared, declared[1]
    FROM (${dimension_records}) JOIN (VALUES
        ('airports.csv', ['iata', 'airport', 'city', 'lat', 'long']),
        ('carriers.csv', ['code', 'description']),
        ('plane-data.csv', ['tailnum', 'type', 'manufacturer', 'aircraft_type', 'engine_type'])
    ) lists(label, declared) USING (label)
    WHERE len([
        name FOR name IN list_intersect(declared, ['lat', 'long'])
        IF NOT regexp_full_match(fields[list_position(names, name)], ' *[+-]?\d+(\.\d+)? *')
    ]) = 0
)
SELECT label, column_no, string_split(header_line, ',')[column_no] AS column_name,
    texts[list_position(names, key_name)] AS row_key, texts[column_no] AS value
FROM (
    SELECT *, unnest(range(1, len(names) + 1)) AS column_no,
        [if(list_contains(${null_tokens}, text), NULL, text) FOR text IN fields] AS texts
    FROM records
) JOIN chosen USING (label)
WHERE NOT list_contains(declared, names[column_no])
    OR list_position(names, names[column_no]) < column_no
