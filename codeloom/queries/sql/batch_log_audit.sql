WITH steps AS (
    SELECT *, batch_id - lag(batch_id) OVER in_order AS step, lead(1) OVER in_order IS NULL AS is_last
    FROM log_reports
    WINDOW in_order AS (PARTITION BY log_id ORDER BY line_no, match_no)
)
SELECT * EXCLUDE (step, is_last),
    CASE WHEN step IS NULL THEN 'first' WHEN step = 1 THEN 'next' WHEN step = 0 THEN 'repeat'
        WHEN step > 1 THEN 'gap' ELSE 'rewind' END AS step_kind,
    is_last
FROM steps
