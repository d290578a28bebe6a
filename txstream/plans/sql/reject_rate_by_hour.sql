SELECT date_trunc('hour', msg_time) AS msg_hour, count(*) AS messages,
       count(reject_reason) AS rejected_messages, count(reject_reason) / count(*) AS reject_rate
FROM classified
GROUP BY ALL
