WITH p AS (
    SELECT product_id, product_name, count(*) AS messages FROM accepted GROUP BY ALL
)
SELECT product_id, product_name, messages,
       CASE WHEN product_id IS NULL THEN 0 ELSE count(product_name) OVER (PARTITION BY product_id) END AS names_for_id
FROM p
