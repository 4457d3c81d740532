-- uses: messages
SELECT r.msg_partition AS refund_partition, r.msg_offset AS refund_offset,
    p.msg_partition AS purchase_partition, p.msg_offset AS purchase_offset,
    user_id, card, merchant_name, p.usd::DOUBLE AS amount_usd,
    p.msg_ts AS purchase_ts, r.msg_ts AS refund_ts
FROM messages AS r JOIN messages AS p USING (user_id, card, merchant_name)
WHERE r.usd < 0 AND p.usd = -r.usd AND r.msg_ts BETWEEN p.msg_ts AND p.msg_ts + INTERVAL 24 HOUR
