WITH a AS (
    SELECT CAST(transaction_date AS DATE) AS d, sum(total_amount) AS s FROM accepted GROUP BY ALL
), l AS (
    SELECT CAST(transaction_date AS DATE) AS d, sum(total_amount) AS s FROM latest GROUP BY ALL
)
SELECT coalesce(a.d, l.d) AS transaction_date, coalesce(a.s, 0) AS all_versions, coalesce(l.s, 0) AS latest_only,
       coalesce(a.s, 0) - coalesce(l.s, 0) AS excess
FROM a FULL OUTER JOIN l ON a.d = l.d
