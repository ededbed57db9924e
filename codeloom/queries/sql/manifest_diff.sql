WITH hashes AS (
    SELECT rel_path, file_id,
        max(content_hash) FILTER (tree = 'old') AS old_hash,
        max(content_hash) FILTER (tree = 'new') AS new_hash
    FROM found_files
    WHERE included
    GROUP BY ALL
)
SELECT *,
    CASE WHEN old_hash IS NULL THEN 'added' WHEN new_hash IS NULL THEN 'removed'
        WHEN old_hash = new_hash THEN 'unchanged' ELSE 'changed' END AS change_kind,
    change_kind IN ('added', 'changed') AS needs_replay
FROM hashes
