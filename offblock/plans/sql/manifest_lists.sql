-- DuckDB forgives a comma before a closing bracket; JSON does not.
WITH checked AS (
    SELECT manifest_id, CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]|NaN|Infinity'
    ) THEN body END AS document
    FROM manifests
)
SELECT manifest_id, document IS NOT NULL AS is_json,
    CASE WHEN json_type(document, '$.datasetVersion.files') = 'ARRAY'
        THEN json_extract(document, '$.datasetVersion.files[*]') END AS files
FROM checked
