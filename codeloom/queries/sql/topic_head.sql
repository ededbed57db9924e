SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY msg_offset, msg_partition)::INT AS message_no,
    msg_partition, msg_offset, msg_key, msg_value
FROM messages
QUALIFY message_no <= 2
