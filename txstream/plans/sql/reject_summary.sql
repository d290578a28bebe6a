SELECT CAST(msg_time AS DATE) AS msg_date, reject_reason, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM classified WHERE reject_reason IS NOT NULL
GROUP BY ALL
