SELECT rel_path, file_id, row_number() OVER (ORDER BY parts) AS file_no
FROM found_files
WHERE tree = 'old' AND included
