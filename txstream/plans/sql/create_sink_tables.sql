SELECT 'transactions' AS table_name, ['transaction_id'] AS primary_key,
       ['transaction_id', 'customer_id', 'transaction_date', 'product_id', 'product_name', 'product_category',
        'product_price', 'product_quantity', 'product_brand', 'currency', 'payment_method', 'total_amount'] AS columns,
       (SELECT count(DISTINCT transaction_id) FROM stored_transactions) AS rows
UNION ALL
SELECT 'sales_per_category', ['transaction_date', 'category'], ['transaction_date', 'category', 'total_sales'],
       (SELECT count(*) FROM (SELECT DISTINCT transaction_date, category FROM prior_sales_per_category))
UNION ALL
SELECT 'sales_per_day', ['transaction_date'], ['transaction_date', 'total_sales'],
       (SELECT count(DISTINCT transaction_date) FROM prior_sales_per_day)
UNION ALL
SELECT 'sales_per_month', ['year', 'month'], ['year', 'month', 'total_sales'],
       (SELECT count(*) FROM (SELECT DISTINCT year, month FROM prior_sales_per_month))
