-- The usable metadata messages.
WITH counted AS (
    SELECT *,
        [if(json_type(body, field) LIKE '%INT', try_cast(json_extract_string(body, field) AS INT), NULL)
            FOR field IN ['$.loc', '$.num_ast_nodes', '$.num_edges', '$.num_functions', '$.num_classes',
                '$.edge_counts.AST', '$.edge_counts.CFG', '$.edge_counts.DFG', '$.edge_counts.CALL']] AS n
    FROM messages
    WHERE topic = 'cpg.metadata' AND file_id IS NOT NULL
)
SELECT * EXCLUDE (n),
    body ->> 'schema_version' AS schema_version,
    body ->> 'event_type' AS event_type,
    body ->> 'event_time' AS event_time,
    n[1] AS loc, n[2] AS num_ast_nodes, n[3] AS num_edges, n[4] AS num_functions, n[5] AS num_classes,
    n[6] AS n_ast, n[7] AS n_cfg, n[8] AS n_dfg, n[9] AS n_call,
    if(json_type(body, '$.imports') = 'ARRAY', body ->> '$.imports[*]', NULL) AS imports
FROM counted
