-- uses: history
WITH cells AS (
    SELECT unnest([
        {column_name: 'user_id', is_text: false, value: user_id::VARCHAR, readable: true},
        ('card', false, card::VARCHAR, true),
        ('txn_year', false, txn_year::VARCHAR, txn_year BETWEEN 1000 AND 9999),
        ('txn_month', false, txn_month::VARCHAR, txn_month BETWEEN 1 AND 12),
        ('txn_day', false, txn_day::VARCHAR, txn_day BETWEEN 1 AND 31),
        ('txn_time', true, txn_time, clock IS NOT NULL),
        ('amount', true, amount, usd IS NOT NULL),
        ('use_chip', true, use_chip, true),
        ('merchant_name', true, merchant_name, true),
        ('merchant_city', true, merchant_city, true),
        ('merchant_state', true, merchant_state, true),
        ('zip', false, (zip + 0)::VARCHAR, true),
        ('mcc', false, mcc::VARCHAR, true),
        ('errors', true, errors, true),
        ('is_fraud', true, is_fraud, is_fraud IN ('Yes', 'No'))
    ], recursive := true)
    FROM history
)
SELECT column_name, count(*) AS total_rows, count(*) - count(value) AS missing,
    count(DISTINCT value) AS distinct_values, max(copies) AS top_count,
    (max(length(value)) FILTER (is_text))::INT AS max_length,
    count(value) FILTER (NOT readable) AS unreadable
FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS copies FROM cells)
GROUP BY ALL
