SELECT transaction_id, customer_id, transaction_date, product_id, product_name, product_category, product_price,
       product_quantity, product_brand, currency, payment_method, total_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset DESC, topic_partition DESC) AS rn
    FROM accepted
) WHERE rn = 1
