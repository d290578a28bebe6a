SELECT CAST(transaction_date AS DATE) AS transaction_date, product_category AS category,
       sum(total_amount) AS total_sales
FROM accepted GROUP BY ALL
