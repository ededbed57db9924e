WITH found AS (SELECT * FROM found_files WHERE tree = 'old'),
listed AS (SELECT * FROM found WHERE included ORDER BY parts LIMIT 15)
SELECT rel_path, row_number() OVER (ORDER BY parts) AS file_no, file_id, size_bytes, content_hash,
    (SELECT count(*) FROM found) AS total_py_found,
    (SELECT count(*) FROM found WHERE NOT included) AS excluded_count,
    count(*) OVER () AS included_count
FROM listed
