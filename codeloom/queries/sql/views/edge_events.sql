-- The usable edge messages.
SELECT *,
    body ->> '$.edge.id' AS edge_id,
    body ->> '$.edge.type' AS edge_type,
    body ->> '$.edge.src_id' AS src_id,
    body ->> '$.edge.dst_id' AS dst_id
FROM messages
WHERE topic = 'cpg.edges' AND edge_id IS NOT NULL AND src_id IS NOT NULL AND dst_id IS NOT NULL
