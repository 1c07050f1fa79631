SELECT manifest_id,
    CASE WHEN NOT is_json THEN 'invalid_json' WHEN files IS NULL THEN 'no_file_list' ELSE 'ok' END
        AS status,
    len(files) AS entries
FROM (${manifest_lists})
