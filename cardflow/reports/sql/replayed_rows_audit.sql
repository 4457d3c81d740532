-- uses: landed
WITH compared AS (
    SELECT *, (user_id, card, txn_date, txn_time, amount_usd, merchant_name) IN (
        SELECT (user_id, card, txn_date, txn_time, amount_usd, merchant_name) FROM warehouse_transactions
    ) AS held
    FROM landed WHERE fits
)
SELECT file_id, count(*) AS fitting, count(*) FILTER (held) AS known,
    coalesce(sum(amount_usd) FILTER (held), 0)::DOUBLE AS known_usd,
    min(txn_date) FILTER (held) AS first_known_date, max(txn_date) FILTER (held) AS last_known_date,
    bool_and(held) AS full_replay
FROM compared GROUP BY ALL
