SELECT customer_id, count(*) AS transactions, sum(total_amount) AS total_spend,
       min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       count(DISTINCT product_category) AS categories
FROM merged_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
