WITH r AS (
    SELECT CAST(transaction_date AS DATE) AS transaction_date, sum(total_amount) AS total_sales
    FROM accepted GROUP BY ALL
)
SELECT coalesce(p.transaction_date, r.transaction_date) AS transaction_date,
       p.total_sales AS stored_total, r.total_sales AS recomputed_total,
       p.total_sales - r.total_sales AS difference,
       CASE WHEN r.total_sales <> 0 THEN p.total_sales / r.total_sales END AS ratio
FROM prior_sales_per_day p FULL OUTER JOIN r ON p.transaction_date = r.transaction_date
