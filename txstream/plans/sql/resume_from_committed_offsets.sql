SELECT a.topic_partition, a.msg_offset, a.customer_id, a.transaction_id, a.transaction_date, a.product_id,
       a.product_name, a.product_category, a.product_price, a.product_quantity, a.product_brand, a.currency,
       a.payment_method, a.total_amount
FROM accepted a
LEFT JOIN (SELECT topic_partition, max(committed_offset) AS committed_offset FROM consumer_offsets
           WHERE group_id = 'sales-analytics' AND topic_name = 'storefront.sales' GROUP BY ALL) c
  ON c.topic_partition = a.topic_partition
WHERE c.committed_offset IS NULL OR a.msg_offset >= c.committed_offset
