-- What a generation sweep deletes.
WITH old_nodes AS (
    SELECT n.*, m.content_hash FROM stored_nodes n JOIN manifest_entries m USING (file_id)
    WHERE n.file_hash != m.content_hash
)
SELECT 'node' AS element_kind, node_id AS element_id, '' AS src_id, '' AS dst_id, file_id, file_hash,
    content_hash AS current_hash, 'stale' AS reason
FROM old_nodes
UNION ALL
SELECT 'edge', edge_id, src_id, dst_id, file_id, file_hash, content_hash,
    if(file_hash != content_hash, 'stale', 'detached')
FROM stored_edges LEFT JOIN manifest_entries USING (file_id)
WHERE file_hash != content_hash
    OR src_id IN (SELECT node_id FROM old_nodes) OR dst_id IN (SELECT node_id FROM old_nodes)
