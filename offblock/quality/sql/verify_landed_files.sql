WITH expected AS (
    SELECT persistent_id, (entry ->> '$.dataFile.filesize')::BIGINT AS expected_size,
        entry ->> '$.dataFile.md5' AS expected_md5
    FROM (${manifest_entries}) WHERE manifest_id = (SELECT max(manifest_id) FROM manifests)
    QUALIFY row_number() OVER (PARTITION BY persistent_id ORDER BY entry_no) = 1
)
SELECT file_id, label, expected_size, expected_md5, CASE
    WHEN e.persistent_id IS NULL THEN 'unlisted'
    WHEN filesize <> expected_size THEN 'size_differs'
    WHEN lower(md5) <> lower(expected_md5) THEN 'md5_differs'
    WHEN filesize IS NULL OR expected_size IS NULL OR md5 IS NULL OR expected_md5 IS NULL
        THEN 'unverified'
    ELSE 'ok'
END AS status
FROM landed_files f LEFT JOIN expected e ON e.persistent_id = f.persistent_id
