WITH bought AS (
    SELECT DISTINCT customer_id, product_name FROM merged_transactions
    WHERE customer_id IS NOT NULL AND product_name IS NOT NULL
),
buyers AS (SELECT product_name, count(*) AS n FROM bought GROUP BY product_name),
customers AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
pairs AS (
    SELECT a.product_name AS one, b.product_name AS two, count(*) AS common_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name
    GROUP BY one, two
)
SELECT one AS product_name, two AS other_product, common_buyers, common_buyers / x.n AS confidence,
       (common_buyers / x.n) / (y.n / customers.n) AS lift
FROM pairs JOIN buyers x ON x.product_name = one JOIN buyers y ON y.product_name = two CROSS JOIN customers
WHERE common_buyers * 100 >= customers.n
