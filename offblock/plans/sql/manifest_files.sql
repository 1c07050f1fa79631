SELECT manifest_id, entry_no, label, entry ->> '$.description' AS description,
    (entry ->> '$.restricted')::BOOLEAN AS restricted,
    (entry -> '$.categories')::VARCHAR[] AS categories,
    (entry ->> '$.dataFile.id')::BIGINT AS data_file_id, persistent_id,
    entry ->> '$.dataFile.filename' AS filename, entry ->> '$.dataFile.contentType' AS content_type,
    (entry ->> '$.dataFile.filesize')::BIGINT AS filesize,
    entry ->> '$.dataFile.checksum.type' AS checksum_type,
    entry ->> '$.dataFile.checksum.value' AS checksum_value,
    CASE WHEN TRY_CAST(created AS DATE)::VARCHAR = created AND length(created) = 10
        THEN created::DATE END AS creation_date
FROM (SELECT *, entry ->> '$.dataFile.creationDate' AS created FROM (${manifest_entries}))
