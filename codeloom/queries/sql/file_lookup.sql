WITH largest AS (SELECT * FROM manifest_entries ORDER BY size_bytes DESC, rel_path LIMIT 1)
SELECT n.* EXCLUDE (file_id, rel_path), file_hash = content_hash AS is_current
FROM stored_nodes n JOIN largest m ON n.rel_path = m.rel_path OR n.file_id = m.file_id
