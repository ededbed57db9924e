-- The winning metadata message of each file.
SELECT * FROM metadata_events
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY msg_offset DESC, msg_partition DESC) = 1
