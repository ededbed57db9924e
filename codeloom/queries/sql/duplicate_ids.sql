SELECT 'nodes' AS store_name, node_id AS element_id, count(*) AS copies, count(DISTINCT [file_hash]) AS variants
FROM graph_nodes GROUP BY node_id HAVING count(*) > 1
UNION ALL
SELECT 'edges', edge_id, count(*), count(DISTINCT [src_id, dst_id])
FROM graph_edges GROUP BY edge_id HAVING count(*) > 1
UNION ALL
SELECT 'documents', file_id, count(*), count(DISTINCT [file_hash])
FROM file_documents GROUP BY file_id HAVING count(*) > 1
