-- Whether each file's current version is stored, on its way, failing or still to replay.
SELECT m.rel_path, m.file_id, d.file_hash AS doc_hash, s.file_hash AS sent_hash, s.msg_time AS sent_at,
    error_at,
    CASE WHEN doc_hash = content_hash AND (sent_hash = content_hash OR s.file_id IS NULL) THEN 'stored'
        WHEN sent_hash = content_hash THEN 'in_flight'
        WHEN error_at IS NOT NULL AND (sent_at IS NULL OR sent_at < error_at) THEN 'failing'
        ELSE 'needs_replay' END AS file_state
FROM manifest_entries m
    LEFT JOIN current_documents d ON d.file_id = m.file_id
    LEFT JOIN latest_metadata s ON s.file_id = m.file_id
    LEFT JOIN (SELECT file_id, max(msg_time) AS error_at FROM error_events GROUP BY ALL) e
        ON e.file_id = m.file_id
