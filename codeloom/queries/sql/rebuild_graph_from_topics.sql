WITH placeholders AS (
    SELECT unnest([src_id, dst_id]) FROM latest_edges EXCEPT SELECT node_id FROM latest_nodes
), elements AS (
    SELECT file_id, 1 AS part FROM stored_nodes
    UNION ALL SELECT file_id, 2 FROM stored_edges
    UNION ALL SELECT file_id, 3 FROM latest_nodes
    UNION ALL SELECT NULL, 3 FROM placeholders
    UNION ALL SELECT file_id, 4 FROM latest_edges
)
SELECT file_id, count(*) FILTER (part = 1) AS nodes_before, count(*) FILTER (part = 2) AS edges_before,
    count(*) FILTER (part = 3) AS nodes_after, count(*) FILTER (part = 4) AS edges_after
FROM elements
GROUP BY ALL
