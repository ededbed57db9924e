WITH counts AS (
    SELECT (SELECT count(*) FROM graph_nodes) AS nodes,
        (SELECT count(*) FROM graph_edges) AS edges,
        (SELECT count(*) FROM file_documents) AS documents,
        (SELECT count(*) FROM manifest_entries) AS manifest_files,
        (SELECT count(DISTINCT edge_type) FROM graph_edges
            WHERE edge_type IN ('AST', 'CFG', 'DFG', 'CALL')) AS edge_types,
        (SELECT count(*) FROM (SELECT 1 FROM graph_nodes GROUP BY node_id HAVING count(*) > 1)) AS duplicate_nodes,
        (SELECT count(*) FROM (SELECT 1 FROM graph_edges GROUP BY edge_id HAVING count(*) > 1)) AS duplicate_edges,
        (SELECT count(*) FROM (SELECT 1 FROM file_documents GROUP BY file_id HAVING count(*) > 1)) AS duplicate_documents
)
SELECT *,
    if(edge_types = 4 AND duplicate_nodes + duplicate_edges + duplicate_documents = 0
        AND documents = manifest_files, 'PASS', 'FAIL') AS verdict
FROM counts
