-- Each file's document with the smallest id.
SELECT * FROM file_documents QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY doc_id) = 1
