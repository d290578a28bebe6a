SELECT topic_partition, msg_offset, customer_id, transaction_id, transaction_date, product_id, product_name,
       product_category, product_price, product_quantity, product_brand, currency, payment_method, total_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_key, msg_value ORDER BY msg_offset, topic_partition) AS copy
    FROM accepted
) WHERE copy = 1
