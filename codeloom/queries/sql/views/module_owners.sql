-- Each module name with the file that owns it.
SELECT regexp_replace(replace(regexp_replace(rel_path, '\.py$', ''), '/', '.'), '\.__init__$', '') AS module_name,
    min(file_id) AS owner_id
FROM current_documents
WHERE rel_path IS NOT NULL
GROUP BY ALL
