WITH attempts AS (
    SELECT *, txn_date + try_cast(txn_time AS TIME) AS moment, coalesce(errors, 'No') = 'No' AS clean
    FROM warehouse_transactions
    WHERE amount_usd > 0 AND regexp_full_match(txn_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT f.transaction_id, f.errors, f.amount_usd::DOUBLE AS amount_usd,
    r.transaction_id IS NOT NULL AS recovered, r.transaction_id AS retry_id,
    datediff('second', f.moment, r.moment) AS wait_seconds
FROM attempts AS f
LEFT JOIN attempts AS r ON r.clean AND r.user_id = f.user_id AND r.card = f.card
    AND r.merchant_name = f.merchant_name AND r.amount_usd = f.amount_usd
    AND r.moment BETWEEN f.moment AND f.moment + INTERVAL 600 SECOND
WHERE NOT f.clean
QUALIFY row_number() OVER (PARTITION BY f.transaction_id ORDER BY r.moment, r.transaction_id) = 1
