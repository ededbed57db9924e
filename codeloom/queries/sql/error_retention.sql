SELECT msg_partition, msg_offset, msg_time, msg_key, file_id, rel_path,
    body ->> 'error_type' AS error_type, body ->> 'message' AS error_message
FROM messages
WHERE topic = 'cpg.errors'
    AND epoch_us(msg_time) >= (SELECT epoch_us(max(msg_time)) - 604800000000 FROM error_messages)
