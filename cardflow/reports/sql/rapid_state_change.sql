-- uses: history
SELECT source_seq, user_id, card, moment AS txn_ts, lag(source_seq) OVER uses AS previous_seq,
    lag(state) OVER uses AS from_state, state AS to_state,
    try_cast(datediff('minute', lag(moment) OVER uses, moment) AS INT) AS minutes_apart
FROM (SELECT *, lower(trim(merchant_state, ' ')) AS state FROM history)
WHERE user_id IS NOT NULL AND card IS NOT NULL AND moment IS NOT NULL AND state IS NOT NULL
WINDOW uses AS (PARTITION BY user_id, card ORDER BY moment, source_seq)
QUALIFY from_state <> to_state AND minutes_apart <= 60
