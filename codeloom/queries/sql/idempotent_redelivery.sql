WITH flat_documents AS (
    SELECT file_id, doc_id, schema_version, event_type, event_time, rel_path, file_hash, loc,
        num_ast_nodes, num_edges, edge_counts.*, num_functions, num_classes, imports
    FROM file_documents
), sizes(store_name, rows_before, rows_after, same) AS (
    SELECT 'nodes', (SELECT count(*) FROM stored_nodes), (SELECT count(*) FROM merged_nodes),
        (SELECT count(*) FROM (FROM stored_nodes INTERSECT FROM merged_nodes))
    UNION ALL
    SELECT 'edges', (SELECT count(*) FROM stored_edges), (SELECT count(*) FROM merged_edges),
        (SELECT count(*) FROM (FROM stored_edges INTERSECT FROM merged_edges))
    UNION ALL
    SELECT 'documents', (SELECT count(*) FROM flat_documents), (SELECT count(*) FROM merged_documents),
        (SELECT count(*) FROM (FROM flat_documents INTERSECT FROM merged_documents))
)
SELECT store_name, 1 AS pass_no, rows_after - rows_before AS inserted, rows_before - same AS changed,
    same AS unchanged, rows_after
FROM sizes
UNION ALL
SELECT store_name, 2, 0, 0, rows_after, rows_after FROM sizes
