SELECT topic_partition, msg_offset,
       first_value(CAST(transaction_date AS DATE)) OVER w AS transaction_date,
       product_category AS category,
       sum(total_amount) OVER w AS total_sales
FROM accepted
WINDOW w AS (PARTITION BY product_category ORDER BY msg_offset, topic_partition
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
