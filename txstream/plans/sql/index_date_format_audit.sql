SELECT date_format, count(*) AS documents FROM (
    SELECT CASE
        WHEN json_type(source_json::JSON, '$.transactionDate') IS NULL THEN 'missing'
        WHEN json_type(source_json::JSON, '$.transactionDate') = 'NULL' THEN 'null'
        WHEN json_type(source_json::JSON, '$.transactionDate') IN ('UBIGINT', 'BIGINT') THEN 'epoch_millis'
        WHEN json_type(source_json::JSON, '$.transactionDate') = 'DOUBLE' THEN 'other_number'
        WHEN json_type(source_json::JSON, '$.transactionDate') != 'VARCHAR' THEN 'other_value'
        WHEN regexp_full_match(source_json->>'$.transactionDate',
             '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z][A-Za-z0-9+/_:-]* [0-9]{4}')
            THEN 'readable_text'
        WHEN regexp_full_match(source_json->>'$.transactionDate', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN 'iso_text'
        ELSE 'other_text' END AS date_format
    FROM index_docs
) GROUP BY date_format
