WITH elements AS (
    SELECT file_id, file_hash, node_id FROM stored_nodes
    UNION ALL BY NAME SELECT file_id, file_hash, edge_id FROM stored_edges
), files AS (
    SELECT file_id, count(node_id) AS file_nodes, count(edge_id) AS file_edges,
        count(DISTINCT file_hash) AS file_generations
    FROM elements
    GROUP BY ALL
)
SELECT e.file_id, file_hash, count(node_id) AS nodes, count(edge_id) AS edges,
    file_nodes, file_edges, file_generations
FROM elements e JOIN files f ON e.file_id IS NOT DISTINCT FROM f.file_id
GROUP BY ALL
