-- uses: messages, cards
WITH running AS (
    SELECT *, count(*) OVER so_far AS txn_count, sum(usd) OVER so_far AS spent
    FROM messages JOIN (FROM cards WHERE is_current) USING (user_id, card)
    WHERE usd IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id, card, ingest_date ORDER BY msg_ts, msg_partition, msg_offset)
)
SELECT user_id, card, ingest_date, msg_partition, msg_offset, msg_ts, txn_count,
    spent::DOUBLE AS running_usd, limit_usd::DOUBLE AS limit_usd
FROM running WHERE spent > running.limit_usd
QUALIFY txn_count = min(txn_count) OVER (PARTITION BY user_id, card, ingest_date)
