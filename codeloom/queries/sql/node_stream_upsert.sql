SELECT * FROM merged_nodes
