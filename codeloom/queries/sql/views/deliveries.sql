-- Every row of the four topics, with its value as JSON if that is an object, and its stated time.
WITH topics AS (
    SELECT 'cpg.nodes' AS topic, * FROM node_messages
    UNION ALL SELECT 'cpg.edges', * FROM edge_messages
    UNION ALL SELECT 'cpg.metadata', * FROM metadata_messages
    UNION ALL SELECT 'cpg.errors', * FROM error_messages
), parsed AS (
    SELECT *,
        if(json_type(try_cast(msg_value AS JSON)) = 'OBJECT', try_cast(msg_value AS JSON), NULL) AS body
    FROM topics
)
SELECT *,
    body ->> 'file_id' AS file_id,
    body ->> 'file_hash' AS file_hash,
    body ->> 'rel_path' AS rel_path,
    CASE WHEN regexp_full_match(body ->> 'event_time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN epoch_us(try_cast(body ->> 'event_time' AS TIMESTAMPTZ)) END AS event_micros
FROM parsed
