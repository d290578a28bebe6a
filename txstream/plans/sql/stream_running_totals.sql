SELECT topic_partition, msg_offset,
       product_category AS category,
       first_value(CAST(transaction_date AS DATE)) OVER c AS category_first_date,
       sum(total_amount) OVER c AS category_total,
       transaction_date AS instant,
       sum(total_amount) OVER i AS instant_total,
       CAST(month(transaction_date) AS INTEGER) AS month,
       first_value(CAST(year(transaction_date) AS INTEGER)) OVER m AS month_first_year,
       sum(total_amount) OVER m AS month_total
FROM accepted
WINDOW c AS (PARTITION BY product_category ORDER BY msg_offset, topic_partition ROWS UNBOUNDED PRECEDING),
       i AS (PARTITION BY transaction_date ORDER BY msg_offset, topic_partition ROWS UNBOUNDED PRECEDING),
       m AS (PARTITION BY month(transaction_date) ORDER BY msg_offset, topic_partition ROWS UNBOUNDED PRECEDING)
