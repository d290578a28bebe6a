SELECT topic_partition, msg_offset, transaction_date,
       sum(total_amount) OVER (PARTITION BY transaction_date ORDER BY msg_offset, topic_partition
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_sales
FROM accepted
