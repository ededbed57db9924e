WITH ids AS (
    SELECT node_id FROM latest_nodes
    UNION SELECT src_id FROM latest_edges
    UNION SELECT dst_id FROM latest_edges
), degrees AS (
    SELECT node_id,
        (SELECT count(*) FROM latest_edges WHERE src_id = node_id) AS out_edges,
        (SELECT count(*) FROM latest_edges WHERE dst_id = node_id) AS in_edges
    FROM ids
)
SELECT d.node_id,
    CASE WHEN n.node_id IS NULL THEN 'placeholder' WHEN out_edges + in_edges = 0 THEN 'isolated'
        ELSE 'filled' END AS node_state,
    node_type, file_id, file_hash, out_edges, in_edges
FROM degrees d LEFT JOIN latest_nodes n ON n.node_id = d.node_id
