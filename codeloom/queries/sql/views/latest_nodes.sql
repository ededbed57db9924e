-- The winning message of each node.
SELECT node_id, node_type, node_label, code_line, start_line, end_line, scope_id, file_id, rel_path, file_hash
FROM node_events
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY msg_offset DESC, msg_partition DESC) = 1
