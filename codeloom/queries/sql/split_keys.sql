WITH per_partition AS (
    SELECT topic, msg_key, msg_partition, count(*) AS n, last(msg_value ORDER BY msg_offset) AS newest
    FROM messages
    WHERE msg_key IS NOT NULL
    GROUP BY ALL
)
SELECT topic, msg_key, list(msg_partition ORDER BY msg_partition) AS partition_list,
    sum(n)::BIGINT AS messages, count(DISTINCT [newest]) > 1 AS conflicting
FROM per_partition
GROUP BY ALL
HAVING count(*) > 1
