SELECT topic_partition, msg_offset, transaction_id, total_amount,
       product_price * product_quantity AS line_total,
       coalesce(abs(total_amount - product_price * product_quantity) <= 1e-6, false) AS matches
FROM accepted
