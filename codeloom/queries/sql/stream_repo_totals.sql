SELECT split_part(coalesce(rel_path, ''), '/', 1) AS top_dir, count(*) AS files,
    coalesce(sum(loc), 0)::BIGINT AS loc,
    coalesce(sum(num_ast_nodes), 0)::BIGINT AS nodes,
    coalesce(sum(num_edges), 0)::BIGINT AS edges,
    coalesce(sum(num_functions), 0)::BIGINT AS function_count,
    coalesce(sum(num_classes), 0)::BIGINT AS class_count
FROM latest_metadata
GROUP BY ALL
