SELECT arg_min(CAST(transaction_date AS DATE), (msg_offset, topic_partition)) AS transaction_date,
       product_category AS category, sum(total_amount) AS total_sales
FROM accepted GROUP BY product_category
