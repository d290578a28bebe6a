WITH delta AS (
    SELECT CAST(transaction_date AS DATE) AS transaction_date, sum(total_amount) AS total_sales
    FROM accepted GROUP BY ALL
)
SELECT coalesce(p.transaction_date, d.transaction_date) AS transaction_date,
       CASE WHEN p.transaction_date IS NULL THEN d.total_sales
            WHEN d.transaction_date IS NULL THEN p.total_sales
            ELSE coalesce(p.total_sales, 0) + d.total_sales END AS total_sales
FROM prior_sales_per_day p FULL OUTER JOIN delta d ON p.transaction_date = d.transaction_date
