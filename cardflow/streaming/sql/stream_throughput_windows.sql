-- uses: messages
SELECT make_timestamptz(epoch_us(msg_ts) // 180000000 * 180000000) AS window_start,
    window_start + INTERVAL 3 MINUTE AS window_end, count(*) AS messages,
    count(*) FILTER (corrupt) AS corrupt, count(*) FILTER (is_fraud = 'Yes') AS fraud,
    count(*) FILTER (is_fraud = 'No') AS kept,
    coalesce(sum(usd) FILTER (is_fraud = 'No'), 0)::DOUBLE AS kept_usd
FROM messages GROUP BY window_start
