WITH delta AS (
    SELECT CAST(transaction_date AS DATE) AS transaction_date, product_category AS category,
           sum(total_amount) AS total_sales
    FROM accepted GROUP BY ALL
)
SELECT * FROM delta
UNION ALL
SELECT DISTINCT p.transaction_date, p.category, p.total_sales FROM prior_sales_per_category p
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.transaction_date = p.transaction_date AND d.category = p.category)
