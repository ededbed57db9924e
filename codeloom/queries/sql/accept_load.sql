WITH n AS (
    SELECT m.rel_path, node_id
    FROM manifest_entries m JOIN stored_nodes s ON s.file_id = m.file_id AND file_hash = content_hash
), e AS (
    SELECT m.rel_path, edge_type, src_id, dst_id
    FROM manifest_entries m JOIN stored_edges s ON s.file_id = m.file_id AND file_hash = content_hash
), repeats AS (
    SELECT file_id FROM graph_nodes GROUP BY file_id, node_id HAVING count(*) > 1
    UNION SELECT file_id FROM graph_edges GROUP BY file_id, edge_id HAVING count(*) > 1
    UNION SELECT file_id FROM file_documents GROUP BY file_id HAVING count(*) > 1
), dangling AS (
    SELECT rel_path FROM (SELECT rel_path, unnest([src_id, dst_id]) AS node_id FROM e) ANTI JOIN n USING (rel_path, node_id)
), stale AS (
    SELECT rel_path FROM manifest_entries JOIN (
        SELECT file_id, file_hash FROM graph_nodes UNION SELECT file_id, file_hash FROM graph_edges) USING (file_id)
    WHERE file_hash != content_hash
), counted AS (
    SELECT m.rel_path, m.file_id, content_hash,
        (SELECT count(*) FROM n WHERE n.rel_path = m.rel_path) AS nodes,
        count(src_id) AS edges,
        [count(*) FILTER (edge_type = 'AST'), count(*) FILTER (edge_type = 'CFG'),
            count(*) FILTER (edge_type = 'DFG'), count(*) FILTER (edge_type = 'CALL')] AS by_type
    FROM manifest_entries m LEFT JOIN e ON e.rel_path = m.rel_path
    GROUP BY m.rel_path, m.file_id, content_hash
), faulted AS (
    SELECT c.*, [fault FOR fault IN [
            if(doc_id IS NULL, 'no_document', NULL),
            if(nodes = 0, 'no_graph', NULL),
            if(doc_id IS NOT NULL AND nodes != coalesce(num_ast_nodes, 0), 'node_count', NULL),
            if(doc_id IS NOT NULL AND edges != coalesce(num_edges, 0), 'edge_count', NULL),
            if(doc_id IS NOT NULL AND by_type != [coalesce(stated, 0) FOR stated IN
                [edge_counts.n_ast, edge_counts.n_cfg, edge_counts.n_dfg, edge_counts.n_call]], 'type_count', NULL),
            if(c.rel_path IN (FROM dangling), 'dangling', NULL),
            if(c.rel_path IN (FROM stale), 'stale', NULL),
            if(c.file_id IN (FROM repeats), 'duplicate', NULL)
        ] IF fault IS NOT NULL] AS faults
    FROM counted c LEFT JOIN file_documents d ON d.file_id = c.file_id AND file_hash = content_hash
    QUALIFY row_number() OVER (PARTITION BY c.rel_path ORDER BY doc_id) = 1
), judged AS (
    SELECT rel_path, nodes, edges, faults,
        CASE WHEN len(faults) = 0 THEN 'PASS' WHEN file_state = 'failing' THEN 'UNPARSABLE' ELSE 'FAIL' END AS verdict
    FROM faulted JOIN file_states USING (rel_path)
)
SELECT *, bool_and(verdict != 'FAIL') OVER ()
    AND (SELECT count(DISTINCT edge_type) FROM e WHERE edge_type IN ('AST', 'CFG', 'DFG', 'CALL')) = 4 AS load_passed
FROM judged
