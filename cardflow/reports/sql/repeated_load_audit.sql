WITH marked AS (
    SELECT transaction_id, amount_usd, row_number() OVER (ORDER BY transaction_id) AS place,
        min(transaction_id) OVER (
            PARTITION BY user_id, card, txn_year, txn_month, txn_day, txn_date, txn_time, amount_usd,
                amount_vnd, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, errors, is_fraud
        ) AS original_id
    FROM warehouse_transactions
), repeats AS (
    SELECT *, place - row_number() OVER (ORDER BY transaction_id) AS run
    FROM marked WHERE transaction_id > original_id
)
SELECT min(transaction_id) AS first_id, max(transaction_id) AS last_id, count(*) AS repeats,
    min(original_id) AS first_original_id, sum(amount_usd)::DOUBLE AS total_usd
FROM repeats GROUP BY run
