-- Every edge with both of its nodes.
SELECT edge_id, src_id, dst_id, edge_type, e.file_id,
    s.node_type AS src_type, s.node_label AS src_label, s.start_line AS src_line,
    d.node_type AS dst_type, d.node_label AS dst_label, d.start_line AS dst_line,
    coalesce(e.file_hash = s.file_hash AND e.file_hash = d.file_hash, false) AS same_generation
FROM stored_edges e
    LEFT JOIN stored_nodes s ON s.node_id = src_id
    LEFT JOIN stored_nodes d ON d.node_id = dst_id
