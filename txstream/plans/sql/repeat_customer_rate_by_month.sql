WITH cm AS (
    SELECT DISTINCT customer_id, CAST(year(transaction_date) AS INTEGER) AS year,
           CAST(month(transaction_date) AS INTEGER) AS month
    FROM merged_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT year, month, count(*) AS active_customers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cm e WHERE e.customer_id = cm.customer_id
                                      AND e.year * 12 + e.month < cm.year * 12 + cm.month)) AS returning_customers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cm e WHERE e.customer_id = cm.customer_id
                                      AND e.year * 12 + e.month < cm.year * 12 + cm.month)) / count(*) AS returning_share
FROM cm GROUP BY year, month
