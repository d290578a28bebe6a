SELECT CAST(a.transaction_date AS DATE) AS transaction_date, count(*) AS messages,
       max(epoch_us(a.msg_time::TIMESTAMP) - epoch_us(a.transaction_date)) / 1e6 AS max_lag_seconds,
       count(*) FILTER (WHERE CAST(a.msg_time AS DATE) > CAST(a.transaction_date AS DATE)) AS next_day_or_later
FROM accepted a GROUP BY ALL
