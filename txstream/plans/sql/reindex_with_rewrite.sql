SELECT doc_id,
       CASE WHEN json_type(source_json::JSON, '$.productCategory') = 'VARCHAR'
            THEN json_merge_patch(source_json, json_object('productCategory',
                     lower(regexp_replace(source_json->>'$.productCategory', '^\s+|\s+$', '', 'g'))))::VARCHAR
            ELSE source_json END AS source_json
FROM index_docs
