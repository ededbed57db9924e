WITH entries AS (
    SELECT DISTINCT file_id, unnest(imports) AS entry FROM current_documents
), resolved AS (
    SELECT * FROM entries JOIN module_owners ON starts_with(entry || '.', module_name || '.')
    WHERE NOT starts_with(entry, '.')
    QUALIFY row_number() OVER (PARTITION BY file_id, entry ORDER BY strlen(module_name) DESC) = 1
)
SELECT file_id AS src_file_id, owner_id AS dst_file_id, module_name AS dst_module, count(*) AS import_names
FROM resolved
WHERE file_id != owner_id
GROUP BY ALL
