WITH pauses AS (
    SELECT *, epoch_us(saved_at) - epoch_us(lag(saved_at) OVER in_order) AS pause
    FROM (SELECT DISTINCT * FROM file_saves)
    WINDOW in_order AS (PARTITION BY rel_path ORDER BY saved_at, save_id)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER in_order AS burst_no
    FROM pauses
    WINDOW in_order AS (PARTITION BY rel_path ORDER BY saved_at, save_id)
)
SELECT rel_path, min(saved_at) AS burst_start, max(saved_at) AS burst_end, count(*) AS saves,
    max(save_id) AS replay_save_id, last(sha256(file_bytes) ORDER BY save_id) AS content_hash
FROM numbered
GROUP BY rel_path, burst_no
