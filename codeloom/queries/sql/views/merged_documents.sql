-- The document store after the metadata topic was merged into it.
WITH written AS (
    SELECT file_id, coalesce(d.doc_id, '') AS stored_doc_id, schema_version, event_type, event_time,
        rel_path, file_hash, loc, num_ast_nodes, num_edges, n_ast, n_cfg, n_dfg, n_call,
        num_functions, num_classes, imports
    FROM latest_metadata LEFT JOIN (SELECT file_id, doc_id FROM current_documents) d USING (file_id)
)
SELECT * FROM written
UNION ALL BY NAME
SELECT doc_id AS stored_doc_id, * EXCLUDE (doc_id, edge_counts), edge_counts.*
FROM file_documents
WHERE doc_id NOT IN (SELECT stored_doc_id FROM written)
