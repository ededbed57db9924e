SELECT count(*) AS files, coalesce(sum(COLUMNS(*)), 0)::BIGINT
FROM (
    SELECT loc, num_ast_nodes AS nodes, num_edges AS edges, num_functions AS function_count,
        num_classes AS class_count, edge_counts.*
    FROM current_documents
)
