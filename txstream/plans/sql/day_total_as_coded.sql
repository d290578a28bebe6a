SELECT CAST(transaction_date AS DATE) AS transaction_date, sum(running) AS total_sales
FROM (
    SELECT transaction_date,
           sum(total_amount) OVER (PARTITION BY transaction_date ORDER BY msg_offset, topic_partition
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM accepted
) GROUP BY ALL
