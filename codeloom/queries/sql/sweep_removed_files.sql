WITH elements AS (
    SELECT file_id, node_id FROM stored_nodes
    UNION ALL BY NAME SELECT file_id, edge_id, src_id, dst_id FROM stored_edges
    UNION ALL BY NAME SELECT file_id, doc_id FROM file_documents
), marked AS (
    SELECT *, file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM manifest_entries) AS removed
    FROM elements
), gone_nodes AS (
    SELECT node_id FROM marked WHERE removed AND node_id IS NOT NULL
), judged AS (
    SELECT *, (removed OR src_id IN (FROM gone_nodes) OR dst_id IN (FROM gone_nodes)) IS TRUE AS gone
    FROM marked
)
SELECT file_id, removed,
    count(node_id) FILTER (gone) AS nodes_deleted, count(edge_id) FILTER (gone) AS edges_deleted,
    count(doc_id) FILTER (gone) AS docs_deleted, count(node_id) FILTER (NOT gone) AS nodes_left,
    count(edge_id) FILTER (NOT gone) AS edges_left, count(doc_id) FILTER (NOT gone) AS docs_left
FROM judged
GROUP BY ALL
