-- What compaction leaves of the node, edge and metadata topics.
WITH latest AS (
    SELECT topic, msg_partition, msg_key, msg_offset, msg_time, msg_value,
        count(*) OVER per_key - 1 AS superseded
    FROM messages
    WINDOW per_key AS (PARTITION BY topic, msg_partition, msg_key)
    QUALIFY msg_offset = max(msg_offset) OVER per_key
)
SELECT * FROM latest WHERE topic != 'cpg.errors' AND msg_key IS NOT NULL AND msg_value IS NOT NULL
