SELECT topic, to_timestamp(floor(event_micros / 3600000000) * 3600) AS hour_start,
    count(*) AS messages, count(DISTINCT file_id) AS files, sum(strlen(msg_value))::BIGINT AS value_bytes,
    count(*) FILTER (epoch_us(msg_time) - event_micros > 600000000) AS late_messages
FROM messages
WHERE event_micros IS NOT NULL
GROUP BY ALL
