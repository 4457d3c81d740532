-- uses: messages
SELECT topic, msg_partition, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - count(*) AS missing_offsets,
    count(*) - count(msg_value) AS null_values, count(msg_value) - count(text) AS undecodable,
    count(text) AS decoded, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM messages GROUP BY topic, msg_partition
