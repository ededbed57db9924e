WITH elements AS (
    SELECT file_id, file_hash, node_id FROM stored_nodes
    UNION ALL BY NAME SELECT file_id, file_hash, edge_id FROM stored_edges
    UNION ALL BY NAME SELECT file_id, file_hash, doc_id, num_ast_nodes, num_edges FROM file_documents
), generations AS (
    SELECT file_id, file_hash, count(node_id) AS nodes, count(edge_id) AS edges, count(doc_id) AS documents,
        first(num_ast_nodes ORDER BY doc_id NULLS LAST) AS doc_nodes,
        first(num_edges ORDER BY doc_id NULLS LAST) AS doc_edges
    FROM elements
    WHERE file_id IS NOT NULL AND file_hash IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    CASE WHEN documents = 0 THEN 'graph_only' WHEN nodes = 0 AND edges = 0 THEN 'document_only'
        WHEN doc_nodes IS NULL OR doc_edges IS NULL THEN 'unknown'
        WHEN nodes = doc_nodes AND edges = doc_edges THEN 'match'
        WHEN nodes < doc_nodes OR edges < doc_edges THEN 'short' ELSE 'excess' END AS finding
FROM generations
