-- uses: history
WITH dated AS (
    SELECT *, min(txn_date) FILTER (is_fraud = 'Yes') OVER (PARTITION BY user_id, card) - txn_date
        BETWEEN 1 AND 30 AS suspect
    FROM history WHERE user_id IS NOT NULL AND card IS NOT NULL AND txn_date IS NOT NULL
)
SELECT merchant_name, count(DISTINCT (user_id, card)) FILTER (suspect) AS exposed_cards,
    count(DISTINCT (user_id, card)) AS all_cards, exposed_cards / all_cards AS exposure_rate,
    min(txn_date) FILTER (suspect) AS first_suspect_date, max(txn_date) FILTER (suspect) AS last_suspect_date
FROM dated WHERE is_fraud = 'No' AND merchant_name IS NOT NULL
GROUP BY merchant_name HAVING exposed_cards >= 2
