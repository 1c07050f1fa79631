WITH labels AS (${manifest_labels}), steps AS (
    SELECT manifest_id, lag(manifest_id) OVER (ORDER BY manifest_id) AS previous_id
    FROM (${manifest_lists}) WHERE files IS NOT NULL
    QUALIFY previous_id IS NOT NULL
), earlier AS (
    SELECT s.*, label, persistent_id FROM steps s JOIN labels l ON l.manifest_id = s.previous_id
), later AS (
    SELECT s.*, label, persistent_id FROM steps s JOIN labels l ON l.manifest_id = s.manifest_id
)
SELECT manifest_id, label, previous_id,
    CASE WHEN e.label IS NULL THEN 'added' WHEN l.label IS NULL THEN 'removed' ELSE 'replaced' END
        AS change_kind,
    e.persistent_id AS old_persistent_id, l.persistent_id AS new_persistent_id
FROM earlier e FULL JOIN later l USING (manifest_id, previous_id, label)
WHERE e.label IS NULL OR l.label IS NULL OR e.persistent_id IS DISTINCT FROM l.persistent_id
