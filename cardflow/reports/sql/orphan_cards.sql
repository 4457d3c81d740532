-- uses: cards, holders
SELECT user_id, card, user_id NOT IN (SELECT user_id FROM holders) AS unknown_user,
    (user_id, card) NOT IN (SELECT (user_id, card) FROM cards) AS unknown_card,
    txn_count, total_usd, first_date, last_date
FROM (
    SELECT user_id, card, count(*) AS txn_count, sum(amount_usd)::DOUBLE AS total_usd,
        min(txn_date) AS first_date, max(txn_date) AS last_date
    FROM warehouse_transactions GROUP BY ALL
)
WHERE unknown_user OR unknown_card
