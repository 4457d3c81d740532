-- uses: history
WITH marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY user_id, card ORDER BY moment)
        + INTERVAL 72 HOUR AS starts
    FROM history
    WHERE is_fraud = 'Yes' AND user_id IS NOT NULL AND card IS NOT NULL AND moment IS NOT NULL
), numbered AS (
    SELECT *, (1 + count(*) FILTER (starts) OVER (PARTITION BY user_id, card ORDER BY moment))::INT AS episode_no
    FROM marked
), episodes AS (
    SELECT user_id, card, episode_no, min(moment) AS first_ts, max(moment) AS last_ts,
        count(*) AS fraud_count, count(DISTINCT merchant_name) AS merchants,
        coalesce(sum(usd), 0)::DOUBLE AS loss_usd,
        first(merchant_name ORDER BY moment, source_seq) AS first_merchant
    FROM numbered GROUP BY ALL
)
SELECT *, (
    SELECT max(moment) FROM history AS good
    WHERE good.user_id = e.user_id AND good.card = e.card AND is_fraud = 'No' AND moment < first_ts
) AS last_good_ts
FROM episodes AS e
