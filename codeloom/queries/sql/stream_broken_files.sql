WITH parsed AS (SELECT file_id, max(msg_time) AS last_parsed_at FROM metadata_events GROUP BY ALL)
SELECT file_id, rel_path, count(*) OVER per_file AS errors, error_type, msg_time AS last_error_at,
    last_parsed_at,
    count(*) FILTER (last_parsed_at IS NULL OR msg_time > last_parsed_at) OVER per_file AS open_errors,
    if(open_errors > 0, 'broken', 'mended') AS file_state
FROM error_events LEFT JOIN parsed USING (file_id)
WINDOW per_file AS (PARTITION BY file_id)
QUALIFY row_number() OVER (per_file ORDER BY msg_time DESC, msg_offset DESC, msg_partition DESC) = 1
