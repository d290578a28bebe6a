SELECT CAST(transaction_date AS DATE) AS transaction_date, product_category, count(*) AS transactions,
       CAST(sum(product_quantity) AS BIGINT) AS units, sum(total_amount) AS total_sales,
       avg(product_price) AS avg_price
FROM merged_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
