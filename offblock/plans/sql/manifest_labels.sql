SELECT manifest_id, label, count(*) AS match_count,
    first(persistent_id ORDER BY entry_no) AS persistent_id
FROM (${manifest_entries})
WHERE label IS NOT NULL
GROUP BY manifest_id, label
