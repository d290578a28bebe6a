SELECT first_day AS transaction_date, count(*) AS new_customers FROM (
    SELECT customer_id, CAST(min(transaction_date) AS DATE) AS first_day
    FROM merged_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY customer_id
) GROUP BY first_day
