SELECT f.node_id AS function_id, f.node_label AS function_name, f.file_id,
    f.end_line::BIGINT - f.start_line + 1 AS line_count,
    count(m.node_id) AS members,
    count(*) FILTER (m.node_type = 'arg') AS params,
    count(*) FILTER (m.node_type = 'Call') AS calls_made,
    count(*) FILTER (m.node_type IN
        ('If', 'IfExp', 'For', 'AsyncFor', 'While', 'ExceptHandler', 'match_case', 'comprehension')) AS branches,
    (SELECT count(DISTINCT src_id) FROM graph_edges WHERE edge_type = 'CALL' AND dst_id = f.node_id) AS calls_received
FROM stored_functions f LEFT JOIN stored_nodes m ON m.scope_id = f.node_id
GROUP BY f.node_id, f.node_label, f.file_id, f.end_line, f.start_line
