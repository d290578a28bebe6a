SELECT CAST(transaction_date AS DATE) AS transaction_date, product_category AS category,
       sum(total_amount) AS total_sales
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset DESC, topic_partition DESC) AS rn
    FROM accepted
) WHERE rn = 1 GROUP BY ALL
