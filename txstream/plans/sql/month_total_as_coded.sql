SELECT arg_min(CAST(year(transaction_date) AS INTEGER), (msg_offset, topic_partition)) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month, sum(total_amount) AS total_sales
FROM accepted GROUP BY month(transaction_date)
