WITH recent AS (
    FROM warehouse_transactions QUALIFY txn_date > max(txn_date) OVER () - 90
)
SELECT * REPLACE (amount_usd::DOUBLE AS amount_usd, amount_vnd::DOUBLE AS amount_vnd)
FROM recent
WHERE is_fraud = 'No'
    AND user_id = (SELECT user_id FROM recent GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
