-- The node store after the node topic was merged into it.
SELECT * FROM latest_nodes
UNION ALL BY NAME
SELECT * FROM stored_nodes ANTI JOIN latest_nodes USING (node_id)
