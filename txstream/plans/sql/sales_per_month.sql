SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       sum(total_amount) AS total_sales
FROM accepted GROUP BY ALL
