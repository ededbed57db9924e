SELECT edge_type, count(*) AS edges, count(DISTINCT file_id) AS files,
    count(*) / sum(count(*)) OVER () AS edge_share,
    row_number() OVER (ORDER BY count(*) DESC, edge_type NULLS LAST)::INT AS type_rank
FROM stored_edges
GROUP BY edge_type
