WITH sent AS (
    SELECT * EXCLUDE (topic, msg_offset, msg_partition)
    FROM element_events
    QUALIFY row_number() OVER (
        PARTITION BY element_kind, element_id, src_id, dst_id ORDER BY msg_offset DESC, msg_partition DESC) = 1
), kept AS (
    SELECT 'node' AS element_kind, node_id AS element_id, '' AS src_id, '' AS dst_id, node_type AS element_type,
        file_id, rel_path, file_hash
    FROM stored_nodes
    WHERE coalesce(node_type, node_label, code_line, scope_id, file_id, rel_path, file_hash) IS NOT NULL
        OR coalesce(start_line, end_line) IS NOT NULL
    UNION ALL SELECT 'edge', edge_id, src_id, dst_id, edge_type, file_id, NULL, file_hash FROM stored_edges
    UNION ALL SELECT 'document', file_id, '', '', NULL, file_id, rel_path, file_hash FROM current_documents
)
SELECT *, false AS reseeded FROM sent
UNION ALL
SELECT *, true FROM kept ANTI JOIN sent USING (element_kind, element_id, src_id, dst_id)
