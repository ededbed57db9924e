WITH steps AS (
    SELECT *, lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS next_offset
    FROM messages
), delivered AS (SELECT topic, msg_partition, count(*) AS all_rows FROM deliveries GROUP BY ALL)
SELECT topic, msg_partition, count(*) AS messages, max(all_rows) - count(*) AS redelivered,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (next_offset > msg_offset + 1) AS gaps,
    count(DISTINCT msg_key) AS distinct_keys, count(*) FILTER (msg_key IS NULL) AS null_keys,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM steps JOIN delivered USING (topic, msg_partition)
GROUP BY topic, msg_partition
