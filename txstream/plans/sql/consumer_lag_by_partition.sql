WITH c AS (
    SELECT group_id, topic_name, topic_partition, max(committed_offset) AS committed_offset
    FROM consumer_offsets GROUP BY ALL
), p AS (
    SELECT topic_name, topic_partition, max(msg_offset) + 1 AS log_end_offset FROM sale_messages GROUP BY ALL
), g AS (SELECT DISTINCT group_id FROM c)
SELECT g.group_id, p.topic_name, p.topic_partition, c.committed_offset, p.log_end_offset,
       (SELECT count(*) FROM sale_messages m WHERE m.topic_name = p.topic_name AND m.topic_partition = p.topic_partition
          AND (c.committed_offset IS NULL OR m.msg_offset >= c.committed_offset)) AS lag_messages
FROM g CROSS JOIN p
LEFT JOIN c ON c.group_id = g.group_id AND c.topic_name = p.topic_name AND c.topic_partition = p.topic_partition
