WITH charges AS (
    SELECT *, year(txn_date) * 12 + month(txn_date) - dense_rank() OVER (
        PARTITION BY user_id, card, merchant_name, amount_usd ORDER BY last_day(txn_date)
    ) AS streak, max(txn_date) OVER () AS today
    FROM warehouse_transactions
)
SELECT user_id, card, merchant_name, charges.amount_usd::DOUBLE AS amount_usd,
    min(txn_date) AS first_date, max(txn_date) AS last_date,
    count(DISTINCT last_day(txn_date))::INT AS months, count(*) AS charges,
    sum(charges.amount_usd)::DOUBLE AS total_usd, datediff('month', last_date, max(today)) <= 1 AS ongoing
FROM charges WHERE charges.amount_usd > 0
GROUP BY user_id, card, merchant_name, charges.amount_usd, streak
HAVING months >= 3
