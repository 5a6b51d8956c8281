SELECT topic, topic_partition, msg_offset, msg_ts AT TIME ZONE 'UTC' AS msg_ts, value FROM request_messages
