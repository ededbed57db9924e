SELECT * FROM merged_documents
