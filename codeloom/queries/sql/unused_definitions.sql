WITH assigned AS (
    SELECT src_id FROM stored_edges JOIN stored_nodes ON node_id = dst_id
    WHERE edge_type = 'AST' AND node_type = 'Store'
)
SELECT node_id, if(node_type = 'arg', 'parameter', 'variable') AS definition_kind, node_label AS var_name,
    file_id, scope_id, start_line
FROM stored_nodes
WHERE (node_type = 'arg' OR node_type = 'Name' AND node_id IN (FROM assigned))
    AND node_id NOT IN (SELECT src_id FROM stored_edges WHERE edge_type = 'DFG')
