-- Every stored node, once.
SELECT DISTINCT * FROM graph_nodes
