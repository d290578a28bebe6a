SELECT topic_partition, msg_offset, customer_id, transaction_id, transaction_date, product_id, product_name,
       product_category, product_price, product_quantity, product_brand, currency, payment_method, total_amount
FROM accepted
