WITH delta AS (
    SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
           sum(total_amount) AS total_sales
    FROM accepted GROUP BY ALL
)
SELECT * FROM delta
UNION ALL
SELECT DISTINCT p.year, p.month, p.total_sales FROM prior_sales_per_month p
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.year = p.year AND d.month = p.month)
