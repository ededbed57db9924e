SELECT topic, msg_partition, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'no_value' WHEN body IS NULL THEN 'not_object'
        ELSE 'missing_id' END AS reason,
    msg_time, msg_key, msg_value
FROM messages
    ANTI JOIN node_events USING (topic, msg_partition, msg_offset)
    ANTI JOIN edge_events USING (topic, msg_partition, msg_offset)
WHERE topic IN ('cpg.nodes', 'cpg.edges')
