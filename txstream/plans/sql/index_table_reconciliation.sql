WITH d AS (
    SELECT doc_id,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.customerId'), 'NULL') IN ('NULL', 'VARCHAR')
                THEN source_json->>'$.customerId' ELSE chr(1) END AS customer_id,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.transactionId'), 'NULL') IN ('NULL', 'VARCHAR')
                THEN source_json->>'$.transactionId' ELSE chr(1) END AS transaction_id,
           json_type(source_json::JSON, '$.transactionDate') AS date_type,
           CASE WHEN json_type(source_json::JSON, '$.transactionDate') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(source_json->>'$.transactionDate' AS DOUBLE) END AS date_millis,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.productId'), 'NULL') IN ('NULL', 'VARCHAR')
                THEN source_json->>'$.productId' ELSE chr(1) END AS product_id,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.productName'), 'NULL') IN ('NULL', 'VARCHAR')
                THEN source_json->>'$.productName' ELSE chr(1) END AS product_name,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.productCategory'), 'NULL') IN ('NULL', 'VARCHAR')
                THEN source_json->>'$.productCategory' ELSE chr(1) END AS product_category,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.productPrice'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
                THEN try_cast(source_json->>'$.productPrice' AS DOUBLE) ELSE 'NaN'::DOUBLE END AS product_price,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.productQuantity'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
                THEN try_cast(source_json->>'$.productQuantity' AS DOUBLE) ELSE 'NaN'::DOUBLE END AS product_quantity,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.productBrand'), 'NULL') IN ('NULL', 'VARCHAR')
                THEN source_json->>'$.productBrand' ELSE chr(1) END AS product_brand,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.currency'), 'NULL') IN ('NULL', 'VARCHAR')
                THEN source_json->>'$.currency' ELSE chr(1) END AS currency,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.paymentMethod'), 'NULL') IN ('NULL', 'VARCHAR')
                THEN source_json->>'$.paymentMethod' ELSE chr(1) END AS payment_method,
           CASE WHEN coalesce(json_type(source_json::JSON, '$.totalAmount'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
                THEN try_cast(source_json->>'$.totalAmount' AS DOUBLE) ELSE 'NaN'::DOUBLE END AS total_amount
    FROM index_docs
), j AS (
    SELECT coalesce(t.transaction_id, d.doc_id) AS id, t.transaction_id IS NOT NULL AS in_table,
           d.doc_id IS NOT NULL AS in_index,
           list_filter([
               CASE WHEN t.currency IS DISTINCT FROM d.currency THEN 'currency' END,
               CASE WHEN t.customer_id IS DISTINCT FROM d.customer_id THEN 'customer_id' END,
               CASE WHEN t.payment_method IS DISTINCT FROM d.payment_method THEN 'payment_method' END,
               CASE WHEN t.product_brand IS DISTINCT FROM d.product_brand THEN 'product_brand' END,
               CASE WHEN t.product_category IS DISTINCT FROM d.product_category THEN 'product_category' END,
               CASE WHEN t.product_id IS DISTINCT FROM d.product_id THEN 'product_id' END,
               CASE WHEN t.product_name IS DISTINCT FROM d.product_name THEN 'product_name' END,
               CASE WHEN t.product_price IS DISTINCT FROM d.product_price THEN 'product_price' END,
               CASE WHEN CAST(t.product_quantity AS DOUBLE) IS DISTINCT FROM d.product_quantity THEN 'product_quantity' END,
               CASE WHEN t.total_amount IS DISTINCT FROM d.total_amount THEN 'total_amount' END,
               CASE WHEN d.date_type IS NULL OR d.date_type = 'NULL' THEN
                        CASE WHEN t.transaction_date IS NULL THEN NULL ELSE 'transaction_date' END
                    WHEN d.date_millis IS NOT NULL AND t.transaction_date IS NOT NULL
                         AND CAST(epoch_ms(CAST(t.transaction_date AS TIMESTAMP)) AS DOUBLE) = d.date_millis THEN NULL
                    ELSE 'transaction_date' END,
               CASE WHEN t.transaction_id IS DISTINCT FROM d.transaction_id THEN 'transaction_id' END
           ], lambda x: x IS NOT NULL) AS diffs
    FROM stored_transactions t FULL OUTER JOIN d ON t.transaction_id = d.doc_id
)
SELECT id AS transaction_id,
       CASE WHEN NOT in_index THEN 'table_only' WHEN NOT in_table THEN 'index_only' ELSE 'differs' END AS status,
       CASE WHEN in_index AND in_table THEN diffs ELSE []::VARCHAR[] END AS differing_fields
FROM j
WHERE NOT in_index OR NOT in_table OR len(diffs) > 0
