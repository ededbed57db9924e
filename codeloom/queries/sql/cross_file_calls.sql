SELECT s.node_id AS symbol_id, s.file_id AS src_file_id, s.node_label AS callee,
    count(*) OVER per_symbol AS candidates, f.node_id AS function_id, f.file_id AS dst_file_id
FROM stored_nodes s
    JOIN current_documents d ON d.file_id = s.file_id
    JOIN stored_functions f ON f.node_label = s.node_label AND f.file_id != s.file_id
    JOIN module_owners ON owner_id = f.file_id
WHERE s.node_type = 'ExternalSymbol' AND list_contains(d.imports, module_name || '.' || s.node_label)
WINDOW per_symbol AS (PARTITION BY s.node_id)
QUALIFY row_number() OVER (per_symbol ORDER BY f.start_line NULLS LAST, f.node_id) = 1
