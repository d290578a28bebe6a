SELECT CAST(transaction_date AS DATE) AS transaction_date, product_category AS category,
       count(*) AS transactions, coalesce(sum(total_amount), 0.0) AS total_sales
FROM merged_transactions
WHERE transaction_date IS NOT NULL AND product_category IS NOT NULL
GROUP BY ALL
