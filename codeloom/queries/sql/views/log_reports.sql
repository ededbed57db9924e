-- Every batch report in the stream logs.
SELECT log_id, line_no, match_no::INT AS match_no,
    regexp_extract(report, 'batch (\d+)', 1)::BIGINT AS batch_id,
    regexp_extract(report, 'upserted (\d+)', 1)::BIGINT AS docs
FROM stream_log,
    unnest(regexp_extract_all(log_line, 'batch \d{1,18}: upserted \d{1,18} metadata docs'))
        WITH ORDINALITY AS found(report, match_no)
