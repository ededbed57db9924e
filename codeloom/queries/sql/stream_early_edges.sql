WITH delays AS (
    SELECT msg_partition, msg_offset, edge_id,
        (SELECT min(epoch_us(n.msg_time)) FROM node_events n
            WHERE n.node_id = e.src_id AND n.file_hash = e.file_hash
                AND abs(epoch_us(n.msg_time) - epoch_us(e.msg_time)) <= 3600000000
        ) - epoch_us(msg_time) AS src_delay,
        (SELECT min(epoch_us(n.msg_time)) FROM node_events n
            WHERE n.node_id = e.dst_id AND n.file_hash = e.file_hash
                AND abs(epoch_us(n.msg_time) - epoch_us(e.msg_time)) <= 3600000000
        ) - epoch_us(msg_time) AS dst_delay
    FROM edge_events e
)
SELECT msg_partition, msg_offset, edge_id,
    CASE WHEN src_delay IS NULL OR dst_delay IS NULL THEN 'unmatched'
        WHEN greatest(src_delay, dst_delay) > 0 THEN 'early' ELSE 'ready' END AS arrival_kind,
    if(arrival_kind = 'unmatched', NULL, greatest(src_delay, dst_delay, 0)) AS wait_micros
FROM delays
