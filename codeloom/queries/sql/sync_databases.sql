WITH stale_nodes AS (
    SELECT node_id FROM merged_nodes JOIN manifest_entries USING (file_id) WHERE file_hash != content_hash
), ids AS (
    SELECT node_id FROM merged_nodes UNION SELECT unnest([src_id, dst_id]) FROM merged_edges EXCEPT FROM stale_nodes
), records AS (
    SELECT 'CpgNode' AS record_kind, node_id AS record_id, '' AS src_id, '' AS dst_id,
        ['id=' || node_id, 'type=' || node_type, 'label=' || node_label, 'code=' || code_line,
            'start_line=' || start_line, 'end_line=' || end_line, 'scope_id=' || scope_id,
            'file_id=' || file_id, 'rel_path=' || rel_path, 'file_hash=' || file_hash] AS properties
    FROM ids LEFT JOIN merged_nodes USING (node_id)
    UNION ALL
    SELECT 'CPG_EDGE', edge_id, src_id, dst_id,
        ['id=' || edge_id, 'type=' || edge_type, 'file_id=' || file_id, 'file_hash=' || file_hash]
    FROM merged_edges LEFT JOIN manifest_entries USING (file_id)
    WHERE (file_hash != content_hash) IS NOT TRUE
        AND src_id NOT IN (FROM stale_nodes) AND dst_id NOT IN (FROM stale_nodes)
    UNION ALL
    SELECT 'file_metadata', file_id, '', '', list_concat(
        ['schema_version=' || schema_version, 'event_type=' || event_type, 'event_time=' || event_time,
            'file_id=' || file_id, 'rel_path=' || rel_path, 'file_hash=' || file_hash, 'loc=' || loc,
            'num_ast_nodes=' || num_ast_nodes, 'num_edges=' || num_edges, 'num_functions=' || num_functions,
            'num_classes=' || num_classes, 'edge_counts.AST=' || n_ast, 'edge_counts.CFG=' || n_cfg,
            'edge_counts.DFG=' || n_dfg, 'edge_counts.CALL=' || n_call],
        ['imports.' || (place - 1) || '=' || name FOR name, place IN imports])
    FROM merged_documents
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY stored_doc_id) = 1
)
SELECT * REPLACE (list_sort([text FOR text IN properties IF text IS NOT NULL]) AS properties) FROM records
