WITH n AS (
    SELECT node_id, file_id, (file_hash != content_hash) IS TRUE AS gone
    FROM merged_nodes LEFT JOIN manifest_entries USING (file_id)
), e AS (
    SELECT file_id, (file_hash != content_hash) IS TRUE
        OR src_id IN (SELECT node_id FROM n WHERE gone) OR dst_id IN (SELECT node_id FROM n WHERE gone) AS gone
    FROM merged_edges LEFT JOIN manifest_entries USING (file_id)
), d AS (
    SELECT file_id, file_hash AS doc_hash, num_ast_nodes AS doc_nodes, num_edges AS doc_edges
    FROM merged_documents
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY stored_doc_id) = 1
), counted AS (
    SELECT rel_path, file_id, content_hash,
        (SELECT count(*) FROM n WHERE n.file_id = m.file_id AND gone) AS nodes_swept,
        (SELECT count(*) FROM e WHERE e.file_id = m.file_id AND gone) AS edges_swept,
        (SELECT count(*) FROM n WHERE n.file_id = m.file_id AND NOT gone) AS nodes,
        (SELECT count(*) FROM e WHERE e.file_id = m.file_id AND NOT gone) AS edges
    FROM manifest_entries m
)
SELECT * EXCLUDE (content_hash),
    (doc_hash = content_hash AND doc_nodes = nodes AND doc_edges = edges) IS TRUE AS in_sync
FROM counted LEFT JOIN d USING (file_id)
