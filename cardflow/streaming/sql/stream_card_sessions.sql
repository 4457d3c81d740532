-- uses: messages
WITH marked AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY user_id, card ORDER BY msg_ts)
        + INTERVAL 30 MINUTE AS starts
    FROM messages WHERE is_fraud = 'No' AND user_id IS NOT NULL AND card IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id, card ORDER BY msg_ts) AS trip
    FROM marked
)
SELECT user_id, card, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS messages,
    count(DISTINCT merchant_name) AS merchants, coalesce(sum(usd), 0)::DOUBLE AS total_usd
FROM numbered GROUP BY user_id, card, trip
