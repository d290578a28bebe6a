SELECT topic_partition, msg_offset, reject_reason, msg_value FROM classified WHERE reject_reason IS NOT NULL
