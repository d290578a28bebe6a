SELECT doc_id,
       CASE WHEN json_type(source_json::JSON, '$.transactionDate') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_merge_patch(source_json, json_object('transactionDate',
                     strftime(epoch_ms(floor(CAST(source_json->>'$.transactionDate' AS DOUBLE))::BIGINT),
                              '%Y-%m-%dT%H:%M:%S')))::VARCHAR
            ELSE source_json END AS source_json
FROM index_docs
