WITH marked AS (
    SELECT e.*, (e.msg_offset, e.msg_partition) AS place, c.topic IS NOT NULL AS remains
    FROM element_events e LEFT JOIN compacted_messages c
        ON (c.topic, c.msg_offset, c.msg_partition) = (e.topic, e.msg_offset, e.msg_partition)
)
SELECT element_kind, element_id, src_id, dst_id,
    count(*) AS messages_before,
    count(*) FILTER (remains) AS messages_after,
    CASE WHEN arg_max(remains, place) THEN 'same' WHEN bool_or(remains) THEN 'older' ELSE 'lost' END AS outcome,
    arg_max_null(file_id, place) FILTER (remains) AS file_id,
    arg_max_null(file_hash, place) FILTER (remains) AS file_hash
FROM marked
GROUP BY element_kind, element_id, src_id, dst_id
