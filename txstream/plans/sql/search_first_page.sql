SELECT doc_id, source_json FROM index_docs ORDER BY doc_id LIMIT 10
