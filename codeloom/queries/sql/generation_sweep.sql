WITH counted AS (
    SELECT rel_path, m.file_id,
        (SELECT count(*) FROM stored_nodes x WHERE x.file_id = m.file_id) AS nodes_before,
        (SELECT count(*) FROM stored_edges x WHERE x.file_id = m.file_id) AS edges_before,
        count(*) FILTER (element_kind = 'node') AS stale_nodes,
        count(*) FILTER (element_kind = 'edge' AND reason = 'stale') AS stale_edges,
        count(*) FILTER (reason = 'detached') AS detached_edges
    FROM manifest_entries m LEFT JOIN swept_elements USING (file_id)
    GROUP BY rel_path, m.file_id
)
SELECT *, nodes_before - stale_nodes AS nodes_after, edges_before - stale_edges - detached_edges AS edges_after
FROM counted
