WITH d AS (
    SELECT CAST(transaction_date AS DATE) AS transaction_date, product_category, sum(total_amount) AS total_sales
    FROM merged_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT transaction_date, product_category, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY transaction_date) <> 0
            THEN total_sales / sum(total_sales) OVER (PARTITION BY transaction_date) END AS share
FROM d
