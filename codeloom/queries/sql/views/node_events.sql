-- The usable node messages.
SELECT *,
    body ->> '$.node.id' AS node_id,
    body ->> '$.node.type' AS node_type,
    body ->> '$.node.label' AS node_label,
    body ->> '$.node.code' AS code_line,
    if(json_type(body, '$.node.start_line') LIKE '%INT', try_cast(body ->> '$.node.start_line' AS INT), NULL) AS start_line,
    if(json_type(body, '$.node.end_line') LIKE '%INT', try_cast(body ->> '$.node.end_line' AS INT), NULL) AS end_line,
    body ->> '$.node.scope_id' AS scope_id
FROM messages
WHERE topic = 'cpg.nodes' AND node_id IS NOT NULL
