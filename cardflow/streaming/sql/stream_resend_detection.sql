-- uses: messages
SELECT msg_partition, msg_offset, msg_ts, lag(msg_partition) OVER same AS previous_partition,
    lag(msg_offset) OVER same AS previous_offset, lag(msg_ts) OVER same AS previous_ts
FROM messages WHERE NOT corrupt
WINDOW same AS (PARTITION BY msg_value ORDER BY msg_ts, msg_partition, msg_offset)
QUALIFY msg_ts <= previous_ts + INTERVAL 10 MINUTE
