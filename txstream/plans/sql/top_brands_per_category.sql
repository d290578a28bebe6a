SELECT product_category, CAST(rank AS INTEGER) AS rank, product_brand, total_sales FROM (
    SELECT product_category, product_brand, sum(total_amount) AS total_sales,
           row_number() OVER (PARTITION BY product_category ORDER BY sum(total_amount) DESC, product_brand) AS rank
    FROM merged_transactions
    WHERE product_category IS NOT NULL AND product_brand IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY product_category, product_brand
) WHERE rank <= 3
