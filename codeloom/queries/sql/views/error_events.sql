-- The error messages that name a file.
SELECT *, body ->> 'error_type' AS error_type
FROM messages
WHERE topic = 'cpg.errors' AND file_id IS NOT NULL
