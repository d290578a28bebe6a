-- Decoded sales-topic messages, written for DuckDB as an independent statement of
-- the decoding rules. Defines the views `classified` (every message of the sales
-- topic with typed fields, `skipped` and `reject_reason`), `accepted`, `latest` (the last
-- accepted version of each id) and `merged_transactions` (stored rows merged with `latest`).
bodies AS (
    SELECT topic_name, topic_partition, msg_offset, msg_time, msg_key, msg_value,
           CASE WHEN msg_value IS NOT NULL THEN try(decode(msg_value)) END AS body
    FROM sale_messages
    WHERE topic_name = 'storefront.sales'
),
objects AS (
    SELECT *,
           body IS NOT NULL AND regexp_full_match(body, '[ \t\r\n]*null[ \t\r\n]*') AS skipped,
           CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS valid_body
    FROM bodies
),
fields AS (
    SELECT *,
           CASE WHEN json_type(valid_body::JSON) = 'OBJECT' THEN json_keys(valid_body::JSON) END AS keys,
           json_extract_string(valid_body::JSON, '$.customerId') AS r_customer_id,
           json_extract_string(valid_body::JSON, '$.transactionId') AS r_transaction_id,
           json_extract_string(valid_body::JSON, '$.transactionDate') AS r_transaction_date,
           json_extract_string(valid_body::JSON, '$.productId') AS r_product_id,
           json_extract_string(valid_body::JSON, '$.productName') AS r_product_name,
           json_extract_string(valid_body::JSON, '$.productCategory') AS r_product_category,
           json_extract_string(valid_body::JSON, '$.productPrice') AS r_product_price,
           json_extract_string(valid_body::JSON, '$.productQuantity') AS r_product_quantity,
           json_extract_string(valid_body::JSON, '$.productBrand') AS r_product_brand,
           json_extract_string(valid_body::JSON, '$.currency') AS r_currency,
           json_extract_string(valid_body::JSON, '$.paymentMethod') AS r_payment_method,
           json_extract_string(valid_body::JSON, '$.totalAmount') AS r_total_amount
    FROM objects
),
typed AS (
    SELECT *,
           try_cast(r_product_price AS DOUBLE) AS p_price,
           try_cast(trunc(try_cast(r_product_quantity AS DOUBLE)) AS INTEGER) AS p_quantity,
           try_cast(r_total_amount AS DOUBLE) AS p_amount,
           CASE WHEN regexp_full_match(trim(r_transaction_date), '-?[0-9]+') THEN
                    CASE WHEN abs(try_cast(trim(r_transaction_date) AS BIGINT)) <= 253402300799999
                         THEN epoch_ms(try_cast(trim(r_transaction_date) AS BIGINT)) END
                ELSE date_trunc('millisecond', try_cast(r_transaction_date AS TIMESTAMPTZ))::TIMESTAMP
           END AS p_date
    FROM fields
),
classified AS (
    SELECT topic_name, topic_partition, msg_offset, msg_time, msg_key, msg_value, skipped,
           r_customer_id AS customer_id,
           r_transaction_id AS transaction_id,
           p_date AS transaction_date,
           r_product_id AS product_id,
           r_product_name AS product_name,
           r_product_category AS product_category,
           coalesce(p_price, 0.0) AS product_price,
           coalesce(p_quantity, 0) AS product_quantity,
           r_product_brand AS product_brand,
           r_currency AS currency,
           r_payment_method AS payment_method,
           coalesce(p_amount, 0.0) AS total_amount,
           CASE
               WHEN skipped THEN NULL
               WHEN keys IS NULL THEN 'malformed'
               WHEN NOT list_has_all(
                        ['customerId', 'transactionId', 'transactionDate', 'productId', 'productName',
                         'productCategory', 'productPrice', 'productQuantity', 'productBrand', 'currency',
                         'paymentMethod', 'totalAmount'], keys) THEN 'unknown_field'
               WHEN r_transaction_id IS NULL OR r_transaction_date IS NULL OR r_product_category IS NULL
                   THEN 'missing_required'
               WHEN (r_product_price IS NOT NULL AND p_price IS NULL)
                    OR (r_product_quantity IS NOT NULL AND p_quantity IS NULL)
                    OR (r_total_amount IS NOT NULL AND (p_amount IS NULL OR isnan(p_amount) OR abs(p_amount) >= 1e14))
                    OR (r_transaction_date IS NOT NULL AND p_date IS NULL) THEN 'bad_value'
               WHEN length(r_customer_id) > 255 OR length(r_transaction_id) > 255 OR length(r_product_id) > 255
                    OR length(r_product_name) > 255 OR length(r_product_category) > 255
                    OR length(r_product_brand) > 255 OR length(r_currency) > 255
                    OR length(r_payment_method) > 255 THEN 'too_long'
           END AS reject_reason
    FROM typed
),
accepted AS (
    SELECT * FROM classified WHERE NOT skipped AND reject_reason IS NULL
)
,
latest AS (
    SELECT transaction_id, customer_id, transaction_date, product_id, product_name, product_category,
           product_price, product_quantity, product_brand, currency, payment_method, total_amount
    FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY msg_offset DESC, topic_partition DESC) AS rn
        FROM accepted
    ) WHERE rn = 1
),
merged_transactions AS (
    SELECT * FROM latest
    UNION ALL
    SELECT transaction_id, customer_id, CAST(transaction_date AS TIMESTAMP), product_id, product_name,
           product_category, product_price, product_quantity, product_brand, currency, payment_method,
           total_amount
    FROM stored_transactions
    WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
)
