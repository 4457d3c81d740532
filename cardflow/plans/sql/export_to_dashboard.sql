-- uses: history, rates
WITH priced AS (
    SELECT *,
        coalesce((SELECT rate FROM rates ORDER BY fetched_at DESC, response_id DESC LIMIT 1), 23000) AS rate
    FROM history
)
SELECT txn_date, count(*) AS txn_count, count(DISTINCT user_id) AS users,
    count(DISTINCT merchant_name) AS merchants, sum(usd)::DOUBLE AS total_usd,
    sum(if(starts_with(amount, '$'), round(usd * rate, 2), 0))::DOUBLE AS total_vnd
FROM priced
WHERE is_fraud = 'No' AND user_id IS NOT NULL AND card IS NOT NULL AND moment IS NOT NULL
    AND usd IS NOT NULL AND length(use_chip) <= 50 AND length(merchant_name) <= 255
    AND length(merchant_city) <= 255 AND length(coalesce(merchant_state, '')) <= 50
    AND length(coalesce(errors, '')) <= 255
GROUP BY ALL
