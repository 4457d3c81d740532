-- uses: cards
WITH uses AS (
    SELECT user_id, card, max(txn_date) AS last_used, (max(last_used) OVER () - last_used)::INT AS idle_days
    FROM warehouse_transactions GROUP BY user_id, card
)
SELECT user_id, card, card_type, limit_usd::DOUBLE AS limit_usd, last_used, idle_days,
    user_id IN (SELECT user_id FROM uses WHERE idle_days < 90) AS holder_active
FROM cards LEFT JOIN uses USING (user_id, card)
WHERE is_current AND (idle_days < 90) IS NOT TRUE
    AND (expires_month < (SELECT date_trunc('month', max(last_used)) FROM uses)) IS NOT TRUE
