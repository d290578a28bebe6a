SELECT CAST(transaction_date AS DATE) AS transaction_date, count(*) AS messages,
       count(*) FILTER (WHERE transaction_date < before) AS late_messages, sum(total_amount) AS total_sales
FROM (
    SELECT transaction_date, total_amount,
           max(transaction_date) OVER (ORDER BY msg_offset, topic_partition
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM accepted
) GROUP BY ALL
