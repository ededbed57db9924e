WITH first_documents AS (
    SELECT rel_path, doc_id, file_hash AS doc_hash, num_ast_nodes AS doc_nodes
    FROM file_documents
    QUALIFY row_number() OVER (PARTITION BY rel_path ORDER BY doc_id) = 1
)
SELECT m.rel_path, file_id, content_hash,
    (SELECT count(*) FROM graph_nodes x WHERE x.file_id = m.file_id) AS nodes_file,
    (SELECT count(*) FROM graph_edges x WHERE x.file_id = m.file_id) AS edges_file,
    (SELECT count(*) FROM graph_nodes x WHERE x.file_id = m.file_id AND file_hash != content_hash) AS stale_nodes,
    (SELECT count(*) FROM graph_edges x WHERE x.file_id = m.file_id AND file_hash != content_hash) AS stale_edges,
    (SELECT count(*) FROM file_documents x WHERE x.rel_path = m.rel_path) AS docs_file,
    doc_id, doc_hash, doc_nodes,
    (SELECT count(*) FROM graph_nodes) AS nodes_total,
    (SELECT count(*) FROM graph_edges) AS edges_total,
    (SELECT count(*) FROM file_documents) AS docs_total,
    (SELECT count(*) FROM (SELECT 1 FROM graph_nodes GROUP BY node_id HAVING count(*) > 1)) AS duplicate_nodes,
    (SELECT count(*) FROM (SELECT 1 FROM graph_edges GROUP BY edge_id HAVING count(*) > 1)) AS duplicate_edges
FROM manifest_entries m LEFT JOIN first_documents USING (rel_path)
