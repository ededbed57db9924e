SELECT edge_id, src_id, dst_id, edge_type, file_id, file_hash,
    src_id IN (SELECT node_id FROM graph_nodes) AS src_known,
    dst_id IN (SELECT node_id FROM graph_nodes) AS dst_known
FROM merged_edges
