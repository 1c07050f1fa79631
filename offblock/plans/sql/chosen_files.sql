SELECT m.label, f.file_id, f.header_line
FROM (${manifest_labels}) m LEFT JOIN landed_files f USING (persistent_id)
WHERE m.manifest_id = (SELECT max(manifest_id) FROM manifests)
QUALIFY row_number() OVER (PARTITION BY m.label ORDER BY landed_at DESC, file_id DESC) = 1
