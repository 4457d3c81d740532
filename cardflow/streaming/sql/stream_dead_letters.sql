-- uses: messages
SELECT msg_partition, msg_offset, ingest_date,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN corrupt THEN 'bad_json'
        WHEN is_fraud = 'Yes' THEN 'fraud'
        ELSE 'unknown_flag' END AS reason,
    coalesce(octet_length(msg_value), 0) AS value_bytes, user_id, usd::DOUBLE AS amount_usd
FROM messages WHERE is_fraud IS DISTINCT FROM 'No'
