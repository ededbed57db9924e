WITH ends AS (
    SELECT src_id AS node_id, true AS starts, file_id FROM stored_edges
    UNION ALL SELECT dst_id, false, file_id FROM stored_edges
), described AS (
    SELECT node_id FROM stored_nodes
    EXCEPT SELECT node_id FROM stored_nodes WHERE COLUMNS(* EXCLUDE (node_id)) IS NULL
)
SELECT node_id, if(node_id IN (SELECT node_id FROM graph_nodes), 'bare', 'missing') AS node_state,
    count(*) FILTER (starts) AS out_edges, count(*) FILTER (NOT starts) AS in_edges,
    min(file_id) AS edge_file_id
FROM ends ANTI JOIN described USING (node_id)
GROUP BY node_id
