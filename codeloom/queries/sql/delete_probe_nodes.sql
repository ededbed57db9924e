WITH probes AS (SELECT * FROM stored_nodes WHERE starts_with(node_id, 'TESTNODE'))
SELECT 'node' AS element_kind, node_id AS element_id, '' AS src_id, '' AS dst_id, file_id FROM probes
UNION ALL
SELECT 'edge', edge_id, src_id, dst_id, file_id
FROM stored_edges
WHERE src_id IN (SELECT node_id FROM probes) OR dst_id IN (SELECT node_id FROM probes)
