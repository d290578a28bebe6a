WITH m AS (
    SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
           sum(total_amount) AS total_sales
    FROM merged_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT year, month, total_sales,
       sum(total_sales) OVER (PARTITION BY year ORDER BY month ROWS UNBOUNDED PRECEDING) AS ytd_sales
FROM m
