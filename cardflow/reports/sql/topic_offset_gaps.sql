SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_offsets, lag(msg_ts) OVER log AS before_ts, msg_ts AS after_ts
FROM pos_messages
WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0
