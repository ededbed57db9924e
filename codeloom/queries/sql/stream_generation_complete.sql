WITH arrivals AS (
    SELECT file_id, file_hash, 'node' AS kind, node_id, min(msg_time) AS first_at FROM node_events GROUP BY ALL
    UNION ALL
    SELECT file_id, file_hash, 'edge', edge_id, min(msg_time) FROM edge_events GROUP BY ALL
), seen AS (
    SELECT file_id, file_hash, count(*) FILTER (kind = 'node') AS nodes_seen,
        count(*) FILTER (kind = 'edge') AS edges_seen, max(first_at) AS all_at
    FROM arrivals
    WHERE file_id IS NOT NULL AND file_hash IS NOT NULL
    GROUP BY ALL
), announced AS (
    SELECT file_id, file_hash, num_ast_nodes AS nodes_expected, num_edges AS edges_expected,
        min(msg_time) OVER generation AS announced_at
    FROM metadata_events
    WINDOW generation AS (PARTITION BY file_id, file_hash)
    QUALIFY row_number() OVER (generation ORDER BY msg_offset DESC, msg_partition DESC) = 1
)
SELECT * EXCLUDE (all_at, announced_at),
    (nodes_seen = nodes_expected AND edges_seen = edges_expected) IS TRUE AS is_complete,
    if(is_complete, greatest(all_at, announced_at), NULL) AS ready_at
FROM seen LEFT JOIN announced USING (file_id, file_hash)
