WITH m AS (
    SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
           sum(total_amount) AS total_sales
    FROM merged_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT m.year, m.month, m.total_sales, p.total_sales AS prev_sales,
       CASE WHEN p.total_sales <> 0 THEN (m.total_sales - p.total_sales) / p.total_sales END AS growth
FROM m LEFT JOIN m p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
