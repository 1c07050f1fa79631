SELECT *, entry ->> '$.label' AS label, entry ->> '$.dataFile.persistentId' AS persistent_id
FROM (
    SELECT manifest_id, unnest(range(1, len(files) + 1)) AS entry_no, unnest(files) AS entry
    FROM (${manifest_lists})
)
