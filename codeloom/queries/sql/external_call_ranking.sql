WITH usage AS (
    SELECT node_label AS callee, count(DISTINCT n.file_id) AS files, count(DISTINCT src_id) AS call_sites
    FROM stored_nodes n LEFT JOIN (FROM stored_edges WHERE edge_type = 'CALL') ON dst_id = node_id
    WHERE node_type = 'ExternalSymbol' AND node_label IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY files DESC, call_sites DESC, callee) AS callee_rank FROM usage
