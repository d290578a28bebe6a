SELECT currency, CAST(rank AS INTEGER) AS rank, customer_id, total_spend, purchases FROM (
    SELECT currency, customer_id, sum(total_amount) AS total_spend, count(*) AS purchases,
           row_number() OVER (PARTITION BY currency ORDER BY sum(total_amount) DESC, customer_id) AS rank
    FROM merged_transactions
    WHERE customer_id IS NOT NULL AND currency IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY currency, customer_id
) WHERE rank <= 10
