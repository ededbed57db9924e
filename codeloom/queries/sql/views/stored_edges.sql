-- Every stored edge, once.
SELECT DISTINCT * FROM graph_edges
