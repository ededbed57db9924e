-- Every usable message, with the element that it describes.
SELECT 'node' AS element_kind, node_id AS element_id, '' AS src_id, '' AS dst_id, node_type AS element_type,
    file_id, rel_path, file_hash, topic, msg_offset, msg_partition
FROM node_events
UNION ALL
SELECT 'edge', edge_id, src_id, dst_id, edge_type, file_id, NULL, file_hash, topic, msg_offset, msg_partition
FROM edge_events
UNION ALL
SELECT 'document', file_id, '', '', NULL, file_id, rel_path, file_hash, topic, msg_offset, msg_partition
FROM metadata_events
