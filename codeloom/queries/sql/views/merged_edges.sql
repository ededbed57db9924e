-- The edge store after the edge topic was merged into it.
SELECT * FROM latest_edges
UNION ALL BY NAME
SELECT * FROM stored_edges ANTI JOIN latest_edges USING (edge_id, src_id, dst_id)
