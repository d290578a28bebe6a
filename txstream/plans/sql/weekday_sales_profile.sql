SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday, count(*) AS transactions,
       sum(total_amount) AS total_sales
FROM merged_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
