WITH numbered AS (
    SELECT log_id, line_no,
        count(*) FILTER (log_line ILIKE '=== spark start%' OR log_line ILIKE '=== spark restart%')
            OVER (PARTITION BY log_id ORDER BY line_no) AS run_no
    FROM stream_log
), runs AS (
    SELECT log_id, run_no, count(batch_id) AS batches, coalesce(sum(docs), 0)::BIGINT AS docs,
        first(batch_id ORDER BY line_no, match_no) FILTER (batch_id IS NOT NULL) AS first_batch,
        last(batch_id ORDER BY line_no, match_no) FILTER (batch_id IS NOT NULL) AS last_batch
    FROM numbered LEFT JOIN log_reports USING (log_id, line_no)
    GROUP BY ALL
), steps AS (
    SELECT *, first_batch - lag(last_batch IGNORE NULLS) OVER (PARTITION BY log_id ORDER BY run_no) AS step
    FROM runs
)
SELECT * EXCLUDE (step),
    CASE WHEN batches = 0 THEN 'idle' WHEN step IS NULL THEN 'initial' WHEN step = 1 THEN 'resumed'
        WHEN step = 0 THEN 'repeated' WHEN step > 1 THEN 'skipped' ELSE 'reset' END AS resume_kind
FROM steps
