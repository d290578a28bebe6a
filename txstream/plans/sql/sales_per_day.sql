SELECT CAST(transaction_date AS DATE) AS transaction_date, sum(total_amount) AS total_sales
FROM accepted GROUP BY ALL
