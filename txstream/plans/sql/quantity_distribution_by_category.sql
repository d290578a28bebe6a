SELECT product_category, product_quantity, count(*) AS transactions
FROM merged_transactions GROUP BY ALL
