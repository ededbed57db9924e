-- The winning message of each edge.
SELECT edge_id, edge_type, src_id, dst_id, file_id, file_hash
FROM edge_events
QUALIFY row_number() OVER (
    PARTITION BY edge_id, src_id, dst_id ORDER BY msg_offset DESC, msg_partition DESC) = 1
