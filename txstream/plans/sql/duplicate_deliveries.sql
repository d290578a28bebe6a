SELECT msg_key, msg_value, count(*) AS copies,
       arg_min(topic_partition, (msg_offset, topic_partition)) AS first_partition,
       min(msg_offset) AS first_offset
FROM sale_messages WHERE topic_name = 'storefront.sales'
GROUP BY msg_key, msg_value HAVING count(*) > 1
