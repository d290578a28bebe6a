SELECT topic_partition, msg_offset,
       first_value(CAST(year(transaction_date) AS INTEGER)) OVER w AS year,
       CAST(month(transaction_date) AS INTEGER) AS month,
       sum(total_amount) OVER w AS total_sales
FROM accepted
WINDOW w AS (PARTITION BY month(transaction_date) ORDER BY msg_offset, topic_partition
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
