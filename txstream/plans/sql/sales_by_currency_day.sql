SELECT CAST(transaction_date AS DATE) AS transaction_date, currency, count(*) AS transactions,
       sum(total_amount) AS total_sales
FROM merged_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
