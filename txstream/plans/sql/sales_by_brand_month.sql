SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       product_category, product_brand, CAST(sum(product_quantity) AS BIGINT) AS units,
       sum(total_amount) AS total_sales
FROM merged_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
