-- uses: history
SELECT source_seq, user_id, card, moment AS txn_ts, count(*) OVER recent AS window_count,
    count(DISTINCT merchant_name) OVER recent AS window_merchants,
    coalesce(sum(usd) OVER recent, 0)::DOUBLE AS window_usd
FROM history WHERE user_id IS NOT NULL AND card IS NOT NULL AND moment IS NOT NULL
WINDOW recent AS (PARTITION BY user_id, card ORDER BY moment RANGE INTERVAL 10 MINUTE PRECEDING)
QUALIFY window_count >= 3
