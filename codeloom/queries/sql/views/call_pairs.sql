-- Callers and callees.
WITH calls AS (
    SELECT DISTINCT src_id, site.scope_id AS caller_id, dst_id AS callee_id
    FROM stored_edges JOIN stored_nodes site ON site.node_id = src_id
    WHERE edge_type = 'CALL' AND site.scope_id IS NOT NULL
)
SELECT caller_id, callee_id, count(*) AS call_sites,
    caller.node_type AS caller_type, caller.node_label AS caller_name,
    callee.node_type AS callee_type, callee.node_label AS callee_name
FROM calls
    JOIN stored_nodes callee ON callee.node_id = callee_id
    LEFT JOIN stored_nodes caller ON caller.node_id = caller_id
GROUP BY ALL
