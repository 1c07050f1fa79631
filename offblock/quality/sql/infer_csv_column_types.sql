WITH columns AS (
    SELECT file_id, unnest(range(1, len(names) + 1)) AS column_no, unnest(names) AS column_name
    FROM (SELECT *, string_split(lower(header_line), ',') AS names FROM landed_files)
    WHERE ends_with(label, '.csv.bz2')
), kinds AS (
    SELECT c.*, CASE
        WHEN line_id IS NULL THEN NULL
        WHEN list_contains(${null_tokens}, ifnull(fields[column_no], '')) THEN 'null'
        WHEN regexp_full_match(fields[column_no], ' *[+-]?\d+ *') THEN 'integer'
        WHEN regexp_full_match(fields[column_no], ' *[+-]?\d+\.\d+ *') THEN 'decimal'
        ELSE 'text'
    END AS kind
    FROM columns c
    LEFT JOIN (FROM (${flight_fields}) WHERE len(fields) <= len(names)) USING (file_id)
), typed AS (
    SELECT file_id, column_no, column_name, count(*) FILTER (kind = 'null') AS null_values,
        count(*) FILTER (kind = 'integer') AS integer_values,
        count(*) FILTER (kind = 'decimal') AS decimal_values,
        count(*) FILTER (kind = 'text') AS text_values,
        CASE WHEN count(kind) = 0 THEN NULL WHEN text_values > 0 THEN 'string'
            WHEN integer_values = count(kind) THEN 'bigint' ELSE 'double' END AS inferred_type
    FROM kinds GROUP BY file_id, column_no, column_name
)
SELECT *, count(DISTINCT inferred_type) OVER (PARTITION BY column_name) > 1 AS drifts FROM typed
