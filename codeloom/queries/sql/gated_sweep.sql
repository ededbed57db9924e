WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM stored_nodes x WHERE x.file_id = m.file_id AND file_hash = content_hash) AS current_nodes,
        (SELECT count(*) FROM stored_edges x WHERE x.file_id = m.file_id AND file_hash = content_hash) AS current_edges
    FROM manifest_entries m
), gates AS (
    SELECT m.*,
        CASE WHEN doc_id IS NULL THEN 'no_document'
            WHEN num_ast_nodes = current_nodes AND num_edges = current_edges THEN 'complete'
            ELSE 'incomplete' END AS gate
    FROM counted m LEFT JOIN file_documents d ON d.file_id = m.file_id AND file_hash = content_hash
    QUALIFY row_number() OVER (PARTITION BY m.rel_path ORDER BY doc_id) = 1
), complete AS (
    SELECT file_id, content_hash FROM gates WHERE gate = 'complete'
), n AS (
    SELECT node_id, file_id, (file_hash != content_hash) IS TRUE AS gone
    FROM stored_nodes LEFT JOIN complete USING (file_id)
), e AS (
    SELECT file_id, (file_hash != content_hash) IS TRUE
        OR src_id IN (SELECT node_id FROM n WHERE gone) OR dst_id IN (SELECT node_id FROM n WHERE gone) AS gone
    FROM stored_edges LEFT JOIN complete USING (file_id)
)
SELECT rel_path, file_id, gate, current_nodes, current_edges,
    (SELECT count(*) FROM n WHERE n.file_id = g.file_id AND gone) AS nodes_deleted,
    (SELECT count(*) FROM e WHERE e.file_id = g.file_id AND gone) AS edges_deleted,
    (SELECT count(*) FROM n WHERE n.file_id = g.file_id AND NOT gone) AS nodes_after,
    (SELECT count(*) FROM e WHERE e.file_id = g.file_id AND NOT gone) AS edges_after
FROM gates g
